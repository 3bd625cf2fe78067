"""Secret scan with Spark's built-in functions.

Fixed patterns find assigned passwords, access keys and long hexadecimal strings. Other long strings are
candidates: a window slides over each, and the Shannon entropy of its characters is kept up to date from
the counts of the character that enters and the one that leaves. Random strings reach a high entropy,
words and repetitions do not. Strings on the allow-list are never reported as such candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6
#: Order of the kinds among spans that start together.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes: who belongs, their characters, and the entropy (bits a character) of a secret.
CLASSES = (
    ("^[0-9A-Fa-f]+$", "0123456789abcdefABCDEF", 3.0),
    ("", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.7),
)
#: Known harmless strings: without a digit or a letter, UUIDs, and words or numbers joined by signs. The last are told by
#: what they lack, a sign at the start or a letter beside a digit: a pattern with repeated groups fails on long strings.
ALLOWED = r"^[^0-9]+$|^[^A-Za-z]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
NOT_JOINED_WORDS = r"^[/_=+-]|[A-Za-z][0-9]|[0-9][A-Za-z]"
#: A date, perhaps with a time, and a sign on either side. What stands before and after it is tested on its own.
DATE = r"[/_=+-]?[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}(?:-?[0-9]{2}){0,2}Z?)?[/_=+-]?"
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
BLOCK_SPANS = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _allowed(value: Column) -> Column:
    return value.rlike(ALLOWED) | ~value.rlike(NOT_JOINED_WORDS)


def _found(text: Column, pattern: str, rank: int, value_group: int = 0) -> Column:
    """Spans of all matches: the lengths of matches and of the text between them give the positions."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    # Spans are listed in blocks, so that adding one never copies more than a block.
    def in_blocks(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_SPANS))

        def add_block(state: Column, start: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("spans"))
            block = F.aggregate(F.slice(parts, start, BLOCK_SPANS), begin, add)
            return _with(block, lambda b: F.struct(b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
        return F.aggregate(starts, begin, add_block, lambda state: F.flatten(state["blocks"]))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        spans = F.when(part["whole"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(pattern), _with(parts, in_blocks)).otherwise(F.array().cast(SPAN))


def _entropy(value: Column, characters: str) -> Column:
    """Highest Shannon entropy of a window of ``value``, from counts that change by one at a time."""
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(characters), c))
    # Each character enters the window, after the one WINDOW places before it has left.
    entering = F.concat(codes, F.array_repeat(F.lit(0), WINDOW))
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), F.transform(codes, lambda c: -c))
    steps = F.filter(F.flatten(F.zip_with(leaving, entering, lambda old, new: F.array(old, new))), lambda c: c != 0)

    def move(state: Column, step: Column) -> Column:
        code, change = F.abs(step), F.signum(step).cast("int")
        count = F.element_at(state["counts"], code)
        total = state["total"] + F.element_at(terms, count + change + 1) - F.element_at(terms, count + 1)
        size = state["size"] + change
        counts = F.transform(state["counts"], lambda n, i: F.when(i == code - 1, n + change).otherwise(n))
        least = F.when(size == WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), size.alias("size"), least.alias("least"))

    begin = F.struct(
        F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("size"),
        F.lit(math.inf).alias("least"),
    )
    return F.aggregate(steps, begin, move, lambda state: math.log2(WINDOW) - state["least"] / WINDOW)


def _is_random(value: Column) -> Column:
    """Whether a candidate's entropy is that of a secret, by the first class it belongs to."""
    (pattern, characters, limit), (_, others, other_limit) = CLASSES
    return F.when(value.rlike(pattern), _entropy(value, characters) >= limit).otherwise(_entropy(value, others) >= other_limit)


def _scan(rows: DataFrame) -> DataFrame:
    """Add the secrets of ``text`` to rows of (row, text)."""
    text = F.col("text")
    assigned = F.filter(_found(text, ASSIGN, 0, 1), lambda s: F.char_length(s["value"]) >= MIN_VALUE)
    base = F.concat(assigned, _found(text, ACCESS, 1), _found(text, HEX, 2))
    found = rows.select("row", "text", base.alias("base"), _found(text, CANDIDATE, 3).alias("candidates"))

    def fresh(span: Column) -> Column:
        overlap = F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
        return ~_allowed(span["value"]) & ~overlap

    def is_secret(part: Column) -> Column:
        return (F.char_length(part) >= WINDOW) & ~_allowed(part) & _is_random(part)

    more = F.filter(F.filter("candidates", fresh), lambda s: F.exists(F.split(s["value"], DATE), is_secret))
    return found.select("row", "text", F.array_sort(F.concat("base", more)).alias("secrets"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text.

    Returns doc_id, text and secrets: an array of (start, rank, end, value) in text order. Positions count
    code points, ends are exclusive, and rank is the kind's place in KINDS. A null text counts as empty.
    Repeated rows are scanned one by one; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return _scan(texts).withColumnRenamed("row", "doc_id")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all other columns stay as they are."""
    found = _scan(docs.select(F.struct("*").alias("row"), "text"))
    text = redact(F.col("text"), F.col("secrets")).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] < state["at"], F.lit("")).otherwise(F.concat(gap, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], more).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, add, rest)).otherwise(text)
