"""Finding secrets in texts: known shapes, and random strings that a tokenizer cannot compress.

Words of a language make long tokens; random strings fall apart into short
ones.  A run of letters and digits with few characters per token is therefore
reported, unless it is a digest of a known length, a UUID or a plain number.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Runs that may be random strings: 20 characters or more with a letter and a digit.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal digests (MD5, SHA-1, SHA-2 of 224 to 512 bits) and UUIDs identify content or rows; they open nothing.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
KNOWN = re.compile("|".join([rf"[0-9A-Fa-f]{{{n}}}" for n in DIGEST_LENGTHS]
                            + [r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"]))
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def text_spans(text: str, encoding: tiktoken.Encoding, most: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order; random strings only where no other kind lies."""
    found, lower = [], text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if max(map(len, text.split()), default=0) >= 16:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        known = sorted(found)
        for m in RUN.finditer(text):
            run = m[0]
            if (any(c.isdigit() for c in run) and not KNOWN.fullmatch(run.strip("+/_=-"))
                    and len(run) <= most * len(encoding.encode_ordinary(run))
                    and not any(a < m.end() and m.start() < b for a, _, b in known)):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str | None = None, most_chars_per_token: float = 2.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every text: (id, ``secrets`` array of kind, start, end in code points).

    Kinds are ``assign`` (a keyword with a value of 8 characters or more),
    ``access`` (access key ids), ``hex`` (32 hexadecimal digits or more) and
    ``random``: runs with at most ``most_chars_per_token`` characters for each
    token of ``vocabulary``, a tiktoken rank file (by default the byte-level one
    in the folder that TOKENIZER_DIR names).  Null and empty texts have none.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not vocabulary and not folder:
        raise ValueError("pass a tiktoken rank file, or set TOKENIZER_DIR to the folder with byte_bpe_50k.tiktoken")
    path = vocabulary or os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "end": end}
                      for start, kind, end in text_spans(text or "", encoding, most_chars_per_token)]
                     for text in batch["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(spans, _SPANS)], names=["_id", "secrets"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"_id {kind}, secrets array<struct<kind:string,start:long,end:long>>"
                           ).withColumnRenamed("_id", id_col)


def joined_spans(spans) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def kind_count(spans: str, kind: str) -> F.Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in ``documents``: counts of the known shapes, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [kind_count("secrets", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("secrets", lambda s: s.kind != "random")
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
