"""Find credentials in documents and tell live-looking ones from copied examples.

Patterns propose spans.  The value of each span is hashed, and over the whole
corpus the distinct documents (repositories) and owners that hold the same hash
are counted: a value that many owners share is an example copied from
documentation, one that a single owner has is likely a real credential.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.common import materialize

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Kinds whose spans are always reported, in the order that breaks ties: pattern, the group
#: that holds the value, and its least length.  A run of hex digits is matched whole or not at
#: all, so its least length can stand in the pattern, and so can that of an access key.
REPORTED = {
    "assign": (_ASSIGN, 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Kinds that are reported only where the corpus says that a single owner has the value.
OWNED = {
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*"), 0, 40),
    "signed_token": (re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    "prefixed_token": (re.compile(r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}"), 0, 20),
}
KINDS = {**REPORTED, **OWNED}
MAX_OWNERS = 1
_SPAN = "struct<kind:string,start:long,end:long,value:string>"


def spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, hash of the value) of all candidates, by start, then kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                value = hashlib.sha256(m[group].encode("utf-8", "replace")).hexdigest()
                found.append((m.start(), rank, kind, m.end(), value))
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Per document: ``doc_id`` and ``findings``, an array by start, then kind.

    A finding has ``kind, start, end`` (code points, end exclusive), the
    SHA-256 ``value`` of the credential, the number of ``documents`` and
    ``owners`` that hold it, and ``live``: at most ``max_owners`` owners have it.
    NULL or empty text has no findings; repeated rows are reported each; rows
    whose id or owner is NULL count as one document or owner together.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [spans(t) if t else [] for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "owner": batch["owner"],
                "spans": [[dict(zip(("kind", "start", "end", "value"), s)) for s in f]
                          for f in found],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = materialize(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), "text").mapInPandas(
            scan, f"doc_id {kind}, owner string, spans array<{_SPAN}>"
        ),
        "secret-spans",
    )
    rows = scanned.withColumn("row", F.monotonically_increasing_id())
    each = rows.where(F.size("spans") > 0).select("row", "doc_id", "owner", F.inline("spans"))
    held = each.groupBy("value", "owner", "doc_id").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("value", "owner").agg(F.count("one").alias("documents"))
    shared = by_owner.groupBy("value").agg(
        F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("owners")
    )
    order = {k: i for i, k in enumerate(KINDS)}
    rank = F.element_at(F.create_map(*[F.lit(x) for kv in order.items() for x in kv]), "kind")
    finding = F.struct(
        "start", rank.alias("rank"), "kind", "end", "value", "documents", "owners",
        (F.col("owners") <= max_owners).alias("live"),
    )
    found = (
        each.join(shared, "value")
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"),
             F.array_sort(F.collect_list(finding)).alias("findings"))
        .select("doc_id", "findings")
    )
    none = scanned.where(F.size("spans") == 0).select(
        "doc_id", F.array().cast(found.schema["findings"].dataType).alias("findings")
    )
    return found.unionByName(none)
