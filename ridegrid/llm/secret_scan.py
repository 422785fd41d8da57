"""Find credentials in texts and confirm encoded ones by their structure.

Three plain rules find assignments of long values to names like ``token``,
access key ids and long hexadecimal runs.  Encoded candidates are reported only
after they have been decoded and their inner structure holds:

* ``key_block``: a PEM block whose Base64 content is a private key, also with
  header lines, and inside JSON or source code with escaped line ends;
* ``signed_token``: three dot-separated parts whose first two are JSON objects,
  the header naming an algorithm;
* ``encoded_key``: a free-standing Base64 or hexadecimal run that is a private key.

A private key is either a DER sequence whose nested lengths fill it exactly and
that starts with a version number, such a sequence of a password-based cipher
and the encrypted key, or the length-prefixed OpenSSH format.  A block whose
headers name a cipher holds nothing but encrypted bytes; there the headers count.
"""
from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.text_bytes import map_texts
from ridegrid.sources.tables import read_table

KINDS = ("assign", "access", "hex", "key_block", "signed_token", "encoded_key")

# Rules: pattern, the group whose length counts, its least length.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:(?!-----).)+)-----END \1PRIVATE KEY-----", re.DOTALL)
# In JSON and source code: a line end written as an escape, and the end of one string with the start of the next.
ESCAPED_END = re.compile(r"\\+(?:[nrt]|u000[aAdD])")
NEXT_STRING = re.compile(r"""["']\s*[+.,\\]?\s*["']|\\+(?=[/\r\n])""")
PEM_HEADER = re.compile(r"^[^\S\n]*([A-Za-z][A-Za-z0-9-]*):(.*)$", re.MULTILINE)
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
OPENSSH = b"openssh-key-v1\0"
# Object identifiers of password-based encryption (PKCS #5 and #12) begin so.
PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key in DER or OpenSSH form."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    if data[:1] != b"\x30":
        return False
    outer = _fields(data)
    if not outer or len(outer) != 1:
        return False
    inner = _fields(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        cipher = _fields(inner[0][1])
        return bool(cipher and inner[1][1]) and cipher[0][0] == 0x06 and cipher[0][1].startswith(PASSWORD_CIPHERS)
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and len(inner[0][1]) == 1 and inner[0][1][0] <= 1


def _decoded(text: str, url: bool = False) -> bytes:
    """The bytes behind Base64 text, or none if it is not valid."""
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if url else None, validate=True)
    except (binascii.Error, ValueError):
        return b""


def _is_key_block(body: str) -> bool:
    """Whether the text between the BEGIN and END lines is a private key."""
    body = NEXT_STRING.sub("", ESCAPED_END.sub("\n", body))
    headers = {name.lower(): value for name, value in PEM_HEADER.findall(body)}
    data = _decoded(PEM_HEADER.sub("", body))
    if "ENCRYPTED" in headers.get("proc-type", "") and "dek-info" in headers:
        return len(data) >= 16 and len(data) % 8 == 0
    return is_private_key(data)


def _is_object(part: str, key: str = "") -> bool:
    try:
        found = json.loads(_decoded(part, url=True))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and (not key or key in found)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end (in code points, end exclusive) and kind of every finding, by start, then kind in the order of ``KINDS``."""
    found = []
    for kind, (pattern, group, least) in RULES.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    if "PRIVATE KEY-----" in text:
        found += [(*m.span(), "key_block") for m in KEY_BLOCK.finditer(text) if _is_key_block(m[2])]
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if _is_object(m[1], "alg") and _is_object(m[2])]
    blocks = [(a, b) for a, b, kind in found if kind == "key_block"]
    for m in BASE64_RUN.finditer(text):
        run = m[0]
        if (run[0] == "M" or run.startswith("b3BlbnNzaC")) and is_private_key(_decoded(run)):
            found.append((*m.span(), "encoded_key"))
        elif run.startswith(("30", "6f70656e737368")) and len(run) % 2 == 0 and not run.strip("0123456789abcdefABCDEF"):
            if is_private_key(bytes.fromhex(run)):
                found.append((*m.span(), "encoded_key"))
    found = [x for x in found if x[2] != "encoded_key" or not any(a <= x[0] < b for a, b in blocks)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redacted(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with every stretch covered by findings replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, carry: list[str], text: str = "text", mark: str | None = None) -> DataFrame:
    """Scan every whole text; null and empty texts have no findings.

    Returns ``row`` (a struct of the ``carry`` columns), ``findings`` (an array
    of start, end and kind) and, with a ``mark``, the ``redacted`` text.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = column.to_pylist()
        spans = [find_secrets(t) if t else [] for t in texts]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        found = {"findings": pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in spans], kind)}
        if mark is not None:
            found["redacted"] = pa.array([redacted(t, x, mark) if x else t for t, x in zip(texts, spans)], pa.string())
        return found

    schema = "findings array<struct<start: long, end: long, kind: string>>"
    return map_texts(docs, text, carry, compute, schema + (", redacted string" if mark is not None else ""))


def _listed(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Findings in every document of ``<root>/documents``: counts by plain rule, their digest, and all spans."""
    found = scan_secrets(read_table(spark, root, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("findings", lambda x: x["kind"].isin(*RULES))
    return found.select(
        "row.doc_id", *[count(kind) for kind in RULES], F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans")
    )
