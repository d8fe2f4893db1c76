"""Secret scanning with corpus-wide ownership frequency.

Patterns find credentials by their form. A second pass weighs every other
random-looking string by who has it: the candidates' hashes are counted by
distinct owner and repository over the whole corpus. A string that many owners
carry is a copied example; one that stays with its owner looks live and is
reported, also where no keyword stands next to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.llm.frames import map_slices, own_columns
from tickpress.session import cut_lineage

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "owned")
PATTERNS = (
    # kind, pattern, group that must be long enough, least length of that group
    ("assign", re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
# A long string with an unbroken run of letters and digits; it is a candidate if that looks drawn at random.
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
RUN = re.compile(r"[A-Za-z0-9]{20,}")
# Addresses and embedded files hold random strings that open nothing.
HARMLESS = re.compile(r"""https?://[^\s"'<>]+|;base64,[A-Za-z0-9+/=]+""")
# Where one character follows another, drawn at random from letters and digits, about 62 % of the
# places change between small letters, capitals and digits; in names made of words far fewer do.
CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
LEAST_CHANGES = 0.42
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("hash", pa.string())]))


def _digest(value: str) -> str:
    """Hash by which a credential is counted, so that no table holds the credential itself."""
    return hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def looks_random(value: str) -> bool:
    """Whether a run in ``value`` mixes small letters, capitals and digits as a random string does."""
    return any(
        len(CHANGE.findall(run)) >= LEAST_CHANGES * (len(run) - 1) and run.lower() != run != run.upper()
        and sum(map(str.isdigit, run)) > 1 for run in RUN.findall(value))


def find_spans(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, hash of the credential) of every match, in code points."""
    known = []
    for kind, pattern, group, least in PATTERNS:
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least:
                known.append(match.span())
                yield (*match.span(), kind, _digest(value))
    found = [match for match in UNBROKEN.finditer(text) if looks_random(match[0])]
    if found:
        known += [match.span() for match in HARMLESS.finditer(text)]
    for match in found:
        if not any(start < match.end() and match.start() < end for start, end in known):
            yield (*match.span(), "owned", _digest(match[0]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``spans`` of each whole text, by start, then kind, beside its ``doc_id``, ``owner`` and ``repository``."""
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        found = [[dict(zip(("start", "end", "kind", "hash"), span, strict=True))
                  for span in sorted(find_spans(t or ""), key=lambda s: (s[0], rank[s[2]]))] for t in rows.pop("text")]
        return rows.assign(spans=pd.Series(found, rows.index, object))

    return map_slices(docs, scan, doc_id=pa.int64(), owner=pa.string(), repository=pa.string(), spans=SPANS)


def ownership(found: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """Per credential hash: distinct owners and repositories, and whether it is a copied example.

    ``found`` has ``owner``, ``repository`` and ``spans``. Repeats within one
    repository are folded before the shuffle, so a credential that fills a third
    of the corpus costs one row per task and repository.
    """
    holders = (
        found.select("owner", "repository", F.explode(F.array_distinct("spans.hash")).alias("hash"))
        .groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n_documents"))
    )
    by_owner = holders.groupBy("hash", "owner").agg(
        F.count(F.lit(1)).alias("n_repositories"), F.sum("n_documents").alias("n_documents"))
    return by_owner.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n_owners"), F.sum("n_repositories").alias("n_repositories"),
        F.sum("n_documents").alias("n_documents"),
    ).withColumn("copied", (F.col("n_owners") > max_owners) | (F.col("n_repositories") > max_repositories))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "source", max_owners: int = 2, max_repositories: int = 4) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans`` (start, end, kind, hash, copied).

    Spans of the three patterns are always reported; ``copied`` tells those that
    more than ``max_owners`` owners or ``max_repositories`` repositories carry.
    Candidates without a pattern are reported only if not copied. Offsets count
    code points, ends are exclusive. A null text has no spans; a null owner or
    repository counts as one of its own. Repeated documents each get their row.
    """
    rows = own_columns(docs, doc_id=doc_id, text=text, owner=owner, repository=repository).select(
        F.col("doc_id").cast("long"), F.col("owner").cast("string"), F.col("repository").cast("string"), "text")
    found = cut_lineage(find_secrets(rows).withColumn("row", F.monotonically_increasing_id()))
    copied = ownership(found, max_owners, max_repositories).select("hash", "copied")
    marked = (
        found.select("row", F.explode("spans").alias("span")).select("row", "span.*")
        .join(copied, "hash")
        .where((F.col("kind") != "owned") | ~F.col("copied"))
        .groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", "hash", "copied")).alias("marked"))
    )
    return found.join(marked, "row", "left").select(
        "doc_id", F.coalesce(F.array_sort("marked", _by_start), F.array()).alias("spans"))


def _by_start(a: Column, b: Column) -> Column:
    def place(span: Column) -> Column:
        return span["start"].cast("long") * len(KINDS) + F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])

    return F.sign(place(a) - place(b)).cast("int")


def mask_secrets(text: Column, spans: Column) -> Column:
    """The text with every reported span replaced: ``<example>`` if copied widely, else ``<secret>``."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None or not len(s) else _masked(t, s)
                          for t, s in zip(texts, found, strict=True)], dtype=object)

    return mask(text, spans)


def _masked(text: str, spans) -> str:
    parts, end = [], 0
    for span in spans:  # by start; spans may overlap
        if span["end"] > end:
            if span["start"] >= end:
                parts += [text[end:span["start"]], "<example>" if span["copied"] else "<secret>"]
            end = span["end"]
    return "".join(parts) + text[end:]
