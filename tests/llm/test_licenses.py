from corpora import SCHEMA, frame

from ledgerspark.llm.licenses import find_licenses

# Made-up paragraphs: statements in wordings the model was not given, and text that only sounds like them.
STATED = {
    "This package is licensed under the MIT License.": "MIT",
    "Distributed under the terms of the Apache License, Version 2.0.": "Apache-2.0",
    "Our images are released under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "proprietary",
}
OTHER = ["Her fishing license ran out in May.", "Licensed under the Zebra Public Terms 9."]


def test_families_are_named_and_others_are_unknown(spark):
    text = "\n".join(["Some prose.", *STATED, *OTHER, "More prose."])
    found = find_licenses(frame(spark, [(1, text), (2, None), (3, ""), (None, "All rights reserved."), (4, "No word of it.")]))
    rows = {(r.doc_id, r.paragraph): (r.statement, r.family) for r in found.collect()}
    assert rows.pop((None, 0)) == ("All rights reserved.", "proprietary")
    lines = [*STATED.items(), *((t, "unknown") for t in OTHER)]
    assert rows == {(1, i + 1): line for i, line in enumerate(lines)}


#: Standard notices as files carry them, and short names.
NOTICES = {
    "Distributed under CC-BY-SA-4.0.": "CC-BY-SA-4.0",
    "BSD-3-Clause": "BSD",
    "MPL-2.0": "MPL-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    """# Licensed under the Apache License, Version
# 2.0 (the "License"); you may not use this file except in compliance
# with the License.""": "Apache-2.0",
    """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""": "GPL-3.0",
    """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""": "LGPL",
    """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""": "MIT",
    """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""": "BSD",
}


def test_wrapped_notices_short_names_and_texts_without_a_title(spark):
    text = "\n\n".join(["Sales grew by 4.0 percent\nin May", *NOTICES, "- one clause\n- by 2.0"])
    rows = find_licenses(frame(spark, [(1, text)])).orderBy("paragraph").collect()
    assert [(r.statement, r.family) for r in rows] == list(NOTICES.items())
    lines = text.split("\n")
    assert all(lines[r.paragraph] == r.statement.split("\n")[0] for r in rows)


#: Statements that are close to another family's, offer two licences or deny one.
CLOSE = {
    "Licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
    "Released under the GNU Lesser General Public License, version 3.": ["LGPL"],
    "All photos are available under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    "The text is under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
    "The text is under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under either of the Apache License, Version 2.0 or the MIT License at your option.": ["Apache-2.0", "MIT"],
    "Not licensed under the MIT License.": ["unknown"],
    "The public license of the general, version 3 of the GNU story.": ["unknown"],
}


def test_close_names_dual_licences_and_denials(spark):
    found = find_licenses(frame(spark, enumerate(CLOSE))).collect()
    assert {t: sorted(r.family for r in found if r.doc_id == i) for i, t in enumerate(CLOSE)} == CLOSE


def test_a_very_long_text(spark):
    text = "No word of it here.\n" * 100_000 + "Released under the MIT License.\n" + "word " * 500_000
    assert [(r.paragraph, r.family) for r in find_licenses(frame(spark, [(1, text)])).collect()] == [(100_000, "MIT")]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
