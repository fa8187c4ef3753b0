"""Manifest validation and sheet clean-up on odd inputs built here."""

import csv
import json
import os

import pytest

from ledgerspark.jobs import ingest
from ledgerspark.plans import ingest as ig
from ledgerspark.sources.files import read_csv, read_manifest_files, write_csv

# Manifest texts made up for the test, one per way a file can be bad or odd.
MANIFESTS = {
    "p/ok/info.json": '{"title": "Gas, \\"north\\" café", "pipelineId": "id1", "metadata": {"labels": ["a", "b|c"]}, "x": 1}',
    "p/empty_labels/info.json": '{"title": " pad ", "pipelineId": "id2", "metadata": {"labels": []}}',
    "p/null_title/info.json": '{"title": null, "pipelineId": "id1", "metadata": {"labels": ["z"]}}',
    "p/missing/info.json": None,
    "p/empty/info.json": "",
    "p/truncated/info.json": '{"title": "t", "pipelineId": "id',
    "p/array/info.json": "[1, 2]",
    "p/no_title/info.json": '{"pipelineId": "id3", "metadata": {"labels": []}}',
    "p/meta_null/info.json": '{"title": "t", "pipelineId": "id3", "metadata": null}',
    "p/no_labels/info.json": '{"title": "t", "pipelineId": "id3", "metadata": {}}',
    "p/null_labels/info.json": '{"title": "t", "pipelineId": "id3", "metadata": {"labels": null}}',
    "p/string_labels/info.json": '{"title": "t", "pipelineId": "id3", "metadata": {"labels": "abc"}}',
    "p/number_labels/info.json": '{"title": "t", "pipelineId": "id3", "metadata": {"labels": ["a", 1]}}',
    "p/text_after/info.json": '{"title": "t", "pipelineId": "id4", "metadata": {"labels": ["a"]}} x',
    "p/member_after/info.json": '{"title": "t", "pipelineId": "id4", "metadata": {"labels": ["a"]}}, "b": 1',
    "p/item_after/info.json": '{"title": "t", "pipelineId": "id4", "metadata": {"labels": ["a"]}}, 1',
    "p/repeated_key/info.json": '{"title": "t", "title": "u", "pipelineId": "id4", "metadata": {"labels": ["a"]}}',
    "p/repeated_inner_key/info.json": '{"title": "t", "pipelineId": 5, "metadata": {"labels": 1, "labels": ["x", "y"]}}',
    "p/half_pair/info.json": '{"title": "\\ud83d", "pipelineId": "id5", "metadata": {"labels": ["a"]}}',
    "p/null_item/info.json": '{"title": "t", "pipelineId": "id3", "metadata": {"labels": ["a", null]}}',
}


def _python_json_check(body):
    if body is None:
        return "missing_file", None
    if body == "":
        return "empty_file", None
    try:
        d = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(d, dict):
        return "bad_json", None
    if not all(k in d for k in ("title", "pipelineId", "metadata")) or not isinstance(d["metadata"], dict) \
            or "labels" not in d["metadata"]:
        return "missing_key", None
    labels = d["metadata"]["labels"]
    if labels is None:
        return "null_labels", None
    if not isinstance(labels, list) or not all(isinstance(x, str) for x in labels):
        return "bad_labels", None
    title = "?" if d["title"] == "\ud83d" else d["title"]
    return None, (title, None if d["pipelineId"] is None else str(d["pipelineId"]), "|".join(labels))


def test_manifest_checks_match_python_json(spark):
    df = spark.createDataFrame(list(MANIFESTS.items()), "path string, body string")
    catalog, rejects = ig.manifest_catalog(df)
    want_rej = {}
    want_cat = []
    for p, b in MANIFESTS.items():
        reason, row = _python_json_check(b)
        if reason:
            want_rej[p] = reason
        else:
            want_cat.append(row)
    assert {r.path: r.reason for r in rejects.collect()} == want_rej
    assert sorted((tuple(r) for r in catalog.collect()), key=str) == sorted(want_cat, key=str)


def test_catalog_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(list(MANIFESTS.items()), "path string, body string")
    catalog, _ = ig.manifest_catalog(df)
    out = os.path.join(scratch_dir, "catalog")
    write_csv(catalog, out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "title,pipelineID,tags"
    back = read_csv(spark, out, "title string, pipelineID string, tags string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, catalog.collect()), key=str)


def test_manifest_files_read_from_folders(spark, scratch_dir):
    for p, b in MANIFESTS.items():
        if b is None:
            continue
        full = os.path.join(scratch_dir, p)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(b)
    files = read_manifest_files(spark, os.path.join(scratch_dir, "p"))
    got = {os.path.relpath(r.path.replace("file:", ""), scratch_dir): r.body for r in files.collect()}
    # a listing of files skips zero-byte ones, so the empty manifest is not seen
    assert got == {p: b for p, b in MANIFESTS.items() if b}


def test_folder_catalog_sees_every_folder(spark, scratch_dir):
    for p, b in MANIFESTS.items():
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, p)))
        if b is not None:
            with open(os.path.join(scratch_dir, p), "w", encoding="utf-8") as fh:
                fh.write(b)
    with open(os.path.join(scratch_dir, "p", "beside"), "w") as fh:
        fh.write("a file, not a folder")
    out = os.path.join(scratch_dir, "catalog")
    found = ingest.manifest_folder_catalog(spark, os.path.join(scratch_dir, "p"), out).collect()
    want = {p.split("/")[1]: _python_json_check(b) for p, b in MANIFESTS.items()}
    assert {r.folder: (r.reason, None if r.reason else (r.title, r.pipeline_id, r.tags)) for r in found} == want
    assert len(found) == len(want)
    back = read_csv(spark, out, "title string, pipelineID string, tags string").collect()
    assert sorted(map(tuple, back), key=str) == sorted((row for reason, row in want.values() if not reason), key=str)


def test_no_folders(spark, scratch_dir):
    assert ingest.manifest_folder_catalog(spark, scratch_dir).collect() == []


def test_one_csv_of_many_parts_keeps_their_order(spark, scratch_dir):
    rows = spark.range(0, 1000, numPartitions=7).selectExpr("id", "concat('a, ', id, '\n\"') as `the text`")
    out = os.path.join(scratch_dir, "numbers")
    write_csv(rows, out)
    assert [f for f in os.listdir(out) if not f.startswith(".")] == ["part-00000.csv"]
    with open(os.path.join(out, "part-00000.csv"), encoding="utf-8", newline="") as fh:
        assert list(csv.reader(fh)) == [["id", "the text"], *([str(i), f'a, {i}\n"'] for i in range(1000))]
    with pytest.raises(FileExistsError):
        write_csv(rows, out)


def test_duplicate_ids(spark):
    df = spark.createDataFrame(list(MANIFESTS.items()), "path string, body string")
    got = [(r.pipeline_id, r.files, r.paths) for r in ig.duplicate_ids(df).collect()]
    assert got == [("id1", 2, ["p/null_title/info.json", "p/ok/info.json"])]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "file string, sheet string, row_no int, col_no int, value string")


def _sheet(file, header, data, sheet="RU"):
    rows = [(file, sheet, r, 0, f"preamble {r}") for r in range(4)]
    rows += [(file, sheet, 4, c, h) for c, h in enumerate(header) if h is not None]
    for i, vals in enumerate(data):
        rows += [(file, sheet, 5 + i, c, v) for c, v in enumerate(vals) if v is not None]
    return rows


def test_clean_sheets_cut_and_columns(spark):
    header = ["Account", "Level", "", "Unnamed: 3", "2026-01-31 00:00:00", "Comments"]
    rows = _sheet("a.xlsx", header, [[" 100 ", "1", "x", "y", "5", None], ["200", None, None, None, "6", "c"],
                                     [None, "x"], ["junk", "j"]])
    rows += _sheet("b.xlsx", ["Account", "Level"], [["1", "a"], ["2", "b"]])
    rows += _sheet("c.xlsx", ["Account"], [[None, "x"], ["9"]])
    rows += _sheet("d.xlsx", ["Level", "Split Label"], [["1", "2"]])
    rows += [("a.xlsx", "Notes", 0, 0, "other sheet")]
    # A fully blank row 6 in e.xlsx (no cells at all) ends its data.
    rows += _sheet("e.xlsx", ["Account"], [["1"]]) + [("e.xlsx", "RU", 7, 0, "after")]
    cells = _cells(spark, rows)
    got = sorted((r.file, r.row_no, r.header, r.value) for r in ig.clean_sheets(cells).collect())
    keep = ["Account", "Level", "2026-01-31 00:00:00", "Comments"]
    want = []
    for rn, vals in ((5, [" 100 ", "1", "5", None]), (6, ["200", None, "6", "c"])):
        want += [("a.xlsx", rn, h, v) for h, v in zip(keep, vals)]
    want += [("b.xlsx", 5, "Account", "1"), ("b.xlsx", 5, "Level", "a"), ("b.xlsx", 6, "Account", "2"),
             ("b.xlsx", 6, "Level", "b"), ("e.xlsx", 5, "Account", "1")]
    assert got == sorted(want, key=lambda t: tuple(str(x) for x in t))
    summary = {r.file: (r.columns_kept, r.rows_kept, r.cut_row, r.rows_dropped)
               for r in ig.sheet_upload_summary(cells).collect()}
    assert summary == {"a.xlsx": (4, 2, 7, 2), "b.xlsx": (2, 2, None, 0), "c.xlsx": (1, 0, 5, 2),
                       "d.xlsx": (2, 0, 5, 1), "e.xlsx": (1, 1, 6, 2)}
