import base64
import math
import random
import re
import zlib
from collections import Counter

import tiktoken
from corpora import SCHEMA, corpus, frame, prose, vocabulary

from ledgerspark.llm import quality_model, quality_rules

MULTI = "byte_bpe_multi_50k.tiktoken"
PROSE = """The harbour office opened again on a quiet morning. Three ships had waited since Monday for news about the
new tariff, and their crews were glad to see lights behind the windows. Nobody expected an answer before noon. Still,
people gathered near the gate, shared bread, talked about storms along the northern coast, and argued over which captain
would leave first. When a clerk finally stepped outside with the papers, every voice fell silent at once."""

#: From the Universal Declaration of Human Rights, which has short texts that repeat some words.
SHORT = {
    "en": """Everyone has the right to freedom of thought, conscience and religion; this right includes freedom to change
his religion or belief, and freedom, either alone or in community with others and in public or private, to manifest his
religion or belief in teaching, practice, worship and observance. Everyone has the right to freedom of opinion and
expression.""",
    "de": """Jeder hat das Recht auf Gedanken-, Gewissens- und Religionsfreiheit; dieses Recht schließt die Freiheit ein,
seine Religion oder seine Weltanschauung zu wechseln, sowie die Freiheit, seine Religion oder seine Weltanschauung allein
oder in Gemeinschaft mit anderen, öffentlich oder privat durch Lehre, Ausübung, Gottesdienst und Kulthandlungen zu
bekennen. Jeder hat das Recht auf Meinungsfreiheit.""",
    "fr": """Toute personne a droit à la liberté de pensée, de conscience et de religion ; ce droit implique la liberté de
changer de religion ou de conviction ainsi que la liberté de manifester sa religion ou sa conviction seule ou en commun,
tant en public qu'en privé, par l'enseignement, les pratiques, le culte et l'accomplissement des rites.""",
    "es": """Toda persona tiene derecho a la libertad de pensamiento, de conciencia y de religión; este derecho incluye la
libertad de cambiar de religión o de creencia, así como la libertad de manifestar su religión o su creencia, individual y
colectivamente, tanto en público como en privado, por la enseñanza, la práctica, el culto y la observancia.""",
}
HINDI = """सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन
प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। प्रत्येक व्यक्ति को जीवन, स्वाधीनता और वैयक्तिक सुरक्षा का अधिकार है।
कोई भी गुलामी या दासता की हालत में न रखा जाएगा।"""


def _counts(text):
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    grams = Counter(zip(w, w[1:], w[2:], strict=False))
    gone = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(gone))


def test_counts_and_verdicts_follow_the_rules(spark):
    rows = [*corpus(), (301, "a b c a b c a"), (302, "x # y\nx # y\n \n \nz|<>"), (303, "a a a"), (304, "a a a a")]
    bands = {"en": quality_rules.Band(1.5, 0.2, 5.0)}
    found = quality_rules.judge(frame(spark, rows), vocabulary(MULTI), bands).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        counts = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        fits = r.chars_per_token >= 1.5 and r.byte_share <= 0.2 and r.token_entropy >= 5.0
        assert r.kept == (not r.base_failed and fits)


def test_token_measures_equal_the_tokenisers(spark):
    with open(vocabulary(MULTI), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("t", pat_str=quality_rules._PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = "The quick brown fox's den, 東京 🙂 and 3,000 more"
    row = quality_rules.judge(frame(spark, [(1, text)]), vocabulary(MULTI)).first()
    ids = encoding.encode_ordinary(" " + text)
    share = [n / len(ids) for n in Counter(ids).values()]
    assert math.isclose(row.chars_per_token, len(text.replace(" ", "")) / len(ids))
    assert math.isclose(row.token_entropy, -sum(p * math.log2(p) for p in share))
    assert row.byte_share > 0


def test_rejected_documents_go_and_the_rest_is_unchanged(spark):
    good = (1, PROSE)
    docs = frame(spark, [good, (2, "buy now " * 100), (3, None), (None, good[1])])
    kept = quality_rules.drop_low_quality(docs, vocabulary(MULTI))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {good, (None, good[1])}
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA), vocabulary(MULTI)).count() == 0


def test_short_prose_is_kept_in_each_language(spark):
    tags = [(lang, text) for lang, text in SHORT.items()] + [(None, text) for text in SHORT.values()]
    rows = [(i, text, lang) for i, (lang, text) in enumerate([*tags, ("EN-us", SHORT["en"]), ("hi", HINDI), (None, HINDI)])]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary(MULTI)).collect()
    assert all(50 <= r.n_words <= 80 for r in found)
    assert [r.doc_id for r in found if not r.kept] == []


def test_junk_is_rejected_whatever_its_language_tag(spark):
    dice = random.Random(4)
    # made up for the test: word fragments with symbols between them
    junk = " ".join("".join(dice.choices(["th", "ea", "nd", "er", "in", "ou"], k=dice.randint(1, 4)))
                    + dice.choice(["&&&", "***", "$$$", "###"]) for _ in range(150))
    rows = [(i, junk, lang) for i, lang in enumerate(["en", "EN", "en-US", "de_AT", "it", "", None])]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary(MULTI)).collect()
    assert not any(r.base_failed or r.kept for r in found)


def test_model_tells_held_out_texts_apart(spark):
    dice = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        words = prose(dice, 60).split()
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" if k % 3 else "win" for k, w in enumerate(words))))
        labels.append((i, good))
    labels += [(None, 1), (5000, None), (5001, 1)]
    docs = frame(spark, [*rows, (700, None), (701, ""), (None, "text")])
    model = quality_model.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = quality_model.score(docs, model).collect()
    assert len(found) == 403
    for r in found:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(held) > 50
    assert sum(r.predicted == r.doc_id % 2 for r in held) / len(held) > 0.95


def test_model_does_not_read_held_out_labels(spark):
    rows = corpus()
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    models = [quality_model.train(frame(spark, rows), spark.createDataFrame(
        [(i, flip if i in held else i % 2) for i, _ in rows], "doc_id long, quality int")) for flip in (0, 1)]
    assert (models[0].weights == models[1].weights).all() and models[0][2:] == models[1][2:]


def test_no_labels_give_an_even_score(spark):
    docs = frame(spark, [(1, "a b")])
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_model.score(docs, model).first().score == 0.5


def test_examples_keep_within_the_bytes_allowed(spark):
    dice = random.Random(9)
    rows = [(i, prose(dice, 40)) for i in range(60)]
    labels = [(i, i % 2) for i, _ in rows]
    long = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 5)
    docs = frame(spark, [*rows, (long, prose(dice, 20_000))])

    def model(labelled, most_bytes):
        return quality_model.train(docs, spark.createDataFrame(labelled, "doc_id long, quality int"), most_bytes=most_bytes)

    without, bounded, whole = model(labels, 1 << 20), model([*labels, (long, 1)], 1 << 20), model([*labels, (long, 1)], 1 << 30)
    assert (bounded.weights == without.weights).all() and (whole.weights != without.weights).any()
    assert not model(labels, 64).weights.any()
