"""The digests that queries return and the stages of the corpus pipeline, on tables made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotplan.llm import queries
from slotplan.llm.byte_pairs import default_vocabulary

WORDS = [a + b for a in "ba de fi go ku la mo ne".split() for b in "ra te si no lu ma pe vi".split()]
KEY = "AKIA" + "Q7ZK" * 5  # made up
# "component_id" and the like are names that stages use for columns of their own.
SCHEMA = "doc_id long, text string, n_chars long, component_id string, secrets string, row int, predicted int"


def texts() -> list[tuple[int, str | None]]:
    pick = random.Random(21)
    passage = " ".join(pick.choices(WORDS, k=30))
    rows = [(1, None), (2, ""), (3, "one two"), (4, f"token={KEY} {KEY}")]
    for i in range(5, 60):
        text = " ".join(pick.choices(WORDS, k=pick.randint(20, 60)))
        rows.append((i, f"{text} {passage}" if i % 9 == 0 else text))
    rows += [(70, rows[20][1]), (71, rows[20][1] + " more"), rows[2], rows[30]]  # copies, and rows that are repeated
    return rows + [(i, f"you are a stupid worthless idiot and i will hurt you {i}") for i in range(100, 130)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, len(t or ""), "x", "y", 1, 0) for i, t in texts()], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in sorted({i for i, _ in texts()})]
    spark.createDataFrame([*labels, (9_999, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, tables):
    coder, want = Tokenizer.from_file(default_vocabulary()), []
    for i, text in texts():
        ids = coder.encode(text or "", add_special_tokens=False).ids
        data = b"".join(n.to_bytes(4, "little") for n in ids)
        want.append((i, len(ids), hashlib.sha256(data).hexdigest(), sha(coder.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.token_digests(spark, tables).collect())) == sorted(want)


def test_secret_digests(spark, tables):
    found = {r.doc_id: r for r in queries.secret_spans(spark, tables).collect()}
    spans = f"assign:0:{6 + len(KEY)},access:6:{6 + len(KEY)},access:{7 + len(KEY)}:{7 + 2 * len(KEY)}"
    row = found[4]
    assert (row.n_assign, row.n_access, row.n_hex, row.spans, row.base_sha256) == (1, 2, 0, spans, sha(spans))
    assert (found[1].spans, found[1].base_sha256) == ("", sha(""))


def test_repeated_passage_digests(spark, tables):
    starts, want = {}, {}
    rows = dict(texts())
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            starts.setdefault(tuple(words[i][k : k + 13]), i)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if starts[tuple(own[k : k + 13])] < i for j in range(13)}
        want[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, tables).collect()}
    assert found == want and any(removed for _, removed, _ in want.values())


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everyone = sorted(i for i, _ in texts())
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    stage = dict(corpus_pipeline.STAGES)

    mild = stage["toxicity"](spark, docs, tables)
    assert mild.columns == docs.columns and ids(mild) == [i for i in everyone if i < 100]
    single = stage["near duplicates"](spark, docs.where("doc_id < 100"), tables)
    assert single.columns == docs.columns and set(everyone) - set(ids(single)) >= {70, 71}
    assert {1, 2, 3, 4, 24} <= set(ids(single))
    cut = stage["repeated passages"](spark, docs, tables)
    assert cut.columns == docs.columns and ids(cut) == everyone
    assert cut.where(F.col("n_chars") != F.char_length("text")).count() == 0
    hidden = stage["secrets"](spark, docs, tables)
    assert hidden.columns == docs.columns and ids(hidden) == everyone
    assert hidden.where("doc_id = 4").first().text == "[secret] [secret]" and hidden.where("doc_id = 1").first().text is None
    packed = stage["packing"](spark, docs, tables)
    assert set(ids(packed)) == set(everyone)
    for name in ("toxicity", "near duplicates", "repeated passages", "secrets", "packing"):
        assert stage[name](spark, docs.limit(0), tables).count() == 0


def test_the_whole_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1, 2, 3, 4, 24} <= left and not left & {70, 71, *range(100, 130)}
