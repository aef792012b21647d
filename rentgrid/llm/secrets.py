"""Secrets in texts, judged by how many repositories and owners of the corpus share each value."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: A value found with at least this many owners is a widely copied example, not a live credential,
#: unless one owner has more than this share of the repositories that hold it: then it leaked from there.
EXAMPLE_OWNERS = 3
OWN_SHARE = 0.9

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long unbroken strings that only the corpus-wide counts can tell from ordinary identifiers.
OPAQUE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")
#: What every text with a candidate contains.
POSSIBLE = r"(?i)password|passwd|secret|token|api_?key|[a-z0-9_-]{20}"


def _random_looking(value: str) -> bool:
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return entropy >= 3.5 and any(c.islower() for c in value) and any(c.isupper() for c in value)


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (code points, end exclusive) and secret value of all candidates in a text."""
    found = []
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    plain = [(start, end) for _, start, end, _ in found]
    for m in OPAQUE.finditer(text):
        if _random_looking(m[0]) and not any(a < m.end() and m.start() < b for a, b in plain):
            found.append(("opaque", m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _candidates(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())]))
    return pa.array(
        [
            [{"start": a, "kind": KINDS.index(k), "end": b, "value": hashlib.sha256(v.encode()).digest()} for k, a, b, v in find_candidates(t or "")]
            for t in texts.to_pylist()
        ],
        kind,
    )


def live_values(pieces: DataFrame) -> DataFrame:
    """``value`` and ``live`` from rows of ``value``, ``repository`` and ``owner``.

    A repository belongs to one owner. Repeats go before the shuffle, so a value found everywhere
    costs no more than the repositories that hold it, and those are counted for each owner first.
    """
    by_owner = pieces.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    live = (F.count("*") < EXAMPLE_OWNERS) | (F.max("repositories") > OWN_SHARE * F.sum("repositories"))
    return by_owner.groupBy("value").agg(live.alias("live"))


def _with_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str | None) -> DataFrame:
    find = F.arrow_udf(_candidates, "array<struct<start:long,kind:int,end:long,value:binary>>").asNondeterministic()
    return docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("mark"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"),
        find(F.col(text_col).cast("string")).alias("candidates"),
    )


def _pieces(seen: DataFrame) -> DataFrame:
    return seen.filter(F.size("candidates") > 0).select("id", "mark", "owner", "repository", F.explode("candidates").alias("c")).select("id", "mark", "owner", "repository", "c.*")


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str | None = None,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Secret spans of every row: ``id_col``, ``mark`` (a hash of the text) and ``found``.

    ``found`` is an array of (start, kind, end, live), in order of start and kind. Assignments,
    access keys and long hexadecimal strings are always listed. A long random-looking string counts
    only if it is live. ``live`` tells whether the value is specific to its owners or a widely copied
    example. Without ``repository_col``, every document is a repository of its own. Owners are counted
    over ``corpus`` if given: the documents from which ``docs`` were chosen, copies included.

    Values are compared by their SHA-256 hashes. Null texts have no spans; a null owner or
    repository is one of its own; repeated rows repeat their result. Texts of any length are searched
    whole, and other columns are ignored.
    """
    columns = (id_col, text_col, owner_col, repository_col)
    seen = cut_lineage(_with_candidates(docs, *columns))
    pieces = _pieces(seen)
    live = live_values(pieces if corpus is None else _pieces(_with_candidates(corpus, *columns)))
    judged = (
        join_totals(pieces.drop("owner", "repository"), live, ["value"], "left")
        .withColumn("live", F.coalesce("live", F.lit(True)))
        .filter(F.col("live") | (F.col("kind") < KINDS.index("opaque")))
        .groupBy(F.col("id").alias("found_id"), F.col("mark").alias("found_mark"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end", "live"))).alias("found"))
    )
    nothing = F.array().cast("array<struct<start:long,kind:int,end:long,live:boolean>>")
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark"))
    return seen.join(judged, same, "left").select(F.col("id").alias(id_col), "mark", F.coalesce("found", nothing).alias("found"))


def summarize_secrets(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per row of ``scan_secrets``: spans of each kind counted and listed, live and copied values counted."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    def count(test):
        return F.size(F.filter("found", test)).cast("long")

    def of_kind(number):
        return lambda s: s["kind"] == number

    plain = F.filter("found", lambda s: s["kind"] < KINDS.index("opaque"))
    return found.select(
        id_col,
        *[count(of_kind(k)).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied_examples"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with live and widely copied values counted."""
    return summarize_secrets(scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")))


def redact_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", corpus: DataFrame | None = None
) -> DataFrame:
    """``docs`` with live secrets replaced by ``[secret]``; examples, other rows and columns stay.

    ``corpus`` is that of ``scan_secrets``. Texts that cannot hold a secret are never shuffled.
    """
    found = scan_secrets(docs, id_col, text_col, owner_col, corpus=corpus)
    live = (
        found.select(F.col(id_col).alias("id"), "mark", F.filter("found", lambda s: s["live"]).alias("spans"))
        .filter(F.size("spans") > 0)
        .dropDuplicates(["id", "mark"])
    )

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for span in found or []:
                if span["end"] > at:
                    parts += [text[at : max(at, span["start"])], "[secret]" if span["start"] >= at else ""]
                    at = span["end"]
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    possible = F.coalesce(F.col(text_col).cast("string").rlike(POSSIBLE), F.lit(False))
    rows = docs.filter(possible).select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_mark"))
    joined = rows.join(live, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), "left")
    text = F.when(F.col("spans").isNull(), F.col("row")[text_col]).otherwise(clean(F.col("row")[text_col].cast("string"), "spans"))
    redacted = joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
    return docs.filter(~possible).unionByName(redacted)
