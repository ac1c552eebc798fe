"""Turtle documents to triples, one document per task row.

Turtle cannot be split inside a document, so the work scales across
documents: `mapInArrow` decodes each row's text on an executor and emits
triples plus one status row per document. A document's tokens are read as they
are needed and its triples packed as they are found, so that memory stays near
the size of its text. The decoder covers the Turtle 1.1
syntax used by the register's files: bases and prefixes (also repeated or empty),
comments, full and prefixed IRIs, `a`, `;` and `,`, nested and labelled
blank nodes, collections, short and long strings with escapes, language tags,
datatypes, and bare numbers and booleans. Anything else is reported as an
error for that document.

Blank-node labels are made unique per document from a hash of its path, so
the same label in two documents names two nodes.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

PARSE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("ok", T.BooleanType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("s", T.StringType(), True),
    T.StructField("p", T.StringType(), True),
    T.StructField("o", T.StringType(), True),
    T.StructField("o_kind", T.StringType(), True),
    T.StructField("o_dt", T.StringType(), True),
    T.StructField("o_lang", T.StringType(), True),
])

#: Triples packed into one Arrow batch.
BATCH_TRIPLES = 10_000
#: Bytes of documents that a task hands to Python together; a longer document goes alone.
BATCH_BYTES = 4 << 20

_PN_PREFIX = r"(?:[A-Za-z\u00C0-\uFFFF][\w.\-\u00B7\u00C0-\uFFFF]*)?"
_PN_ESCAPE = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?\#@%]"
_PN_LOCAL = (
    r"(?:(?:[\w:\u00B7\u00C0-\uFFFF]|" + _PN_ESCAPE + r")"
    r"(?:\.*(?:[\w:\-\u00B7\u00C0-\uFFFF]|" + _PN_ESCAPE + r"))*)?"
)

_TOKEN = re.compile(
    r"""
    (?P<ws>\s+|\#[^\n]*)
  | (?P<long>\"\"\"(?:[^"\\]|\\.|"(?!""))*\"\"\"|'''(?:[^'\\]|\\.|'(?!''))*''')
  | (?P<str>"(?:[^"\\\n\r]|\\.)*"|'(?:[^'\\\n\r]|\\.)*')
  | (?P<iri><(?:[^<>"{}|^`\\\x00-\x20]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*>)
  | (?P<bnode>_:[\w\-.\u00B7\u00C0-\uFFFF]*[\w\-\u00B7\u00C0-\uFFFF])
  | (?P<lang>@[A-Za-z]+(?:-[A-Za-z0-9]+)*)
  | (?P<dtmark>\^\^)
  | (?P<num>[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+))
  | (?P<pname>""" + _PN_PREFIX + ":" + _PN_LOCAL + r""")
  | (?P<word>[A-Za-z]+)
  | (?P<punct>[.;,\[\]()])
    """,
    re.VERBOSE,
)

_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


class TurtleError(ValueError):
    pass


def _code_point(escape: str, length: int) -> str:
    """The character of a numeric escape; surrogates are none."""
    if len(escape) == length and re.fullmatch(r"\\[uU][0-9A-Fa-f]+", escape):
        code = int(escape[2:], 16)
        if code < 0xD800 or 0xDFFF < code <= 0x10FFFF:
            return chr(code)
    raise TurtleError(f"bad escape {escape}")


def _unescape(body: str) -> str:
    out = []
    i = 0
    while i < len(body):
        ch = body[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        nxt = body[i + 1] if i + 1 < len(body) else ""
        if nxt in _ESCAPES:
            out.append(_ESCAPES[nxt])
            i += 2
        elif nxt in ("u", "U"):
            end = i + (6 if nxt == "u" else 10)
            out.append(_code_point(body[i:end], end - i))
            i = end
        else:
            raise TurtleError(f"bad escape \\{nxt}")
    return "".join(out)


def _tokens(text: str):
    pos = 0
    line = 1
    n = len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if not m:
            snippet = text[pos:pos + 20].split("\n")[0]
            if text[pos] in "\"'":
                raise TurtleError(f"line {line}: unterminated string")
            raise TurtleError(f"line {line}: unexpected text {snippet!r}")
        kind = m.lastgroup
        val = m.group(kind)
        if kind != "ws":
            yield kind, val, line
        line += val.count("\n")
        pos = m.end()


class _Parser:
    def __init__(self, text: str, scope: str, lower_tags: bool, out):
        self.lower_tags = lower_tags
        self.tokens = _tokens(text)
        self.next = (None, None, 0)
        self.prefixes: dict[str, str] = {}
        self.base = ""
        self.scope = scope
        self.anon = 0
        self.out = out

    def advance(self):
        self.next = next(self.tokens, (None, None, self.next[2]))

    def peek(self):
        return self.next

    def take(self):
        t = self.peek()
        if t[0] is None:
            raise TurtleError(f"line {t[2]}: unexpected end of document")
        self.advance()
        return t

    def expect_punct(self, ch: str):
        k, v, line = self.peek()
        if k != "punct" or v != ch:
            raise TurtleError(f"line {line}: expected '{ch}'" + (f", found {v!r}" if v else " at end of document"))
        self.advance()

    def new_bnode(self) -> str:
        self.anon += 1
        return f"_:{self.scope}x{self.anon}"

    def label(self, lab: str) -> str:
        return f"_:{self.scope}_{lab[2:]}"

    def resolved(self, iri: str) -> str:
        """An IRI as it stands if it is absolute, else joined to the base; an empty fragment keeps its `#`."""
        if not self.base or re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", iri):
            return iri
        joined = urljoin(self.base, iri)
        return joined + "#" if iri.endswith("#") and not joined.endswith("#") else joined

    def iri_of(self, kind: str, val: str, line: int) -> str:
        if kind == "iri":
            return self.resolved(_unescape(val[1:-1]))
        pfx, _, local = val.partition(":")
        if pfx not in self.prefixes:
            raise TurtleError(f"line {line}: undefined prefix '{pfx}:'")
        local = re.sub(r"\\([_~.\-!$&'()*+,;=/?#@%])", r"\1", local)
        return self.prefixes[pfx] + local

    def parse(self):
        self.advance()
        while self.peek()[0] is not None:
            k, v, line = self.peek()
            if k == "word" and v.upper() == "PREFIX" or (k == "lang" and v == "@prefix"):
                self.take()
                self.directive(sparql=(k == "word"))
            elif k == "word" and v.upper() == "BASE" or (k == "lang" and v == "@base"):
                self.take()
                k2, v2, line2 = self.take()
                if k2 != "iri":
                    raise TurtleError(f"line {line2}: base needs an IRI")
                self.base = self.iri_of(k2, v2, line2)
                if k == "lang":
                    self.expect_punct(".")
            else:
                self.statement()

    def directive(self, sparql: bool):
        k, v, line = self.take()
        if k != "pname" or not v.endswith(":"):
            raise TurtleError(f"line {line}: bad prefix name {v!r}")
        k2, v2, line2 = self.take()
        if k2 != "iri":
            raise TurtleError(f"line {line2}: prefix needs an IRI")
        self.prefixes[v[:-1]] = self.iri_of(k2, v2, line2)
        if not sparql:
            self.expect_punct(".")

    def statement(self):
        k, v, line = self.peek()
        if k == "punct" and v == "[":
            self.take()
            empty = self.peek()[1] == "]"
            subj = self.bnode_props()
            if empty or not (self.peek()[0] == "punct" and self.peek()[1] == "."):
                self.pred_obj_list(subj)
        else:
            subj = self.subject()
            self.pred_obj_list(subj)
        self.expect_punct(".")

    def subject(self):
        k, v, line = self.take()
        if k in ("iri", "pname"):
            return self.iri_of(k, v, line), "iri"
        if k == "bnode":
            return self.label(v), "bnode"
        if k == "punct" and v == "(":
            return self.collection()
        raise TurtleError(f"line {line}: expected a subject, found {v!r}")

    def bnode_props(self):
        node = (self.new_bnode(), "bnode")
        if self.peek()[0] == "punct" and self.peek()[1] == "]":
            self.take()
            return node
        self.pred_obj_list(node)
        self.expect_punct("]")
        return node

    def collection(self):
        items = []
        while not (self.peek()[0] == "punct" and self.peek()[1] == ")"):
            if self.peek()[0] is None:
                raise TurtleError("unterminated collection")
            items.append(self.object())
        self.take()
        if not items:
            return RDF + "nil", "iri"
        cells = [self.new_bnode() for _ in items]
        for idx, (cell, item) in enumerate(zip(cells, items)):
            self.emit((cell, "bnode"), RDF + "first", item)
            rest = (cells[idx + 1], "bnode", "", "") if idx + 1 < len(cells) else (RDF + "nil", "iri", "", "")
            self.emit((cell, "bnode"), RDF + "rest", rest)
        return cells[0], "bnode"

    def pred_obj_list(self, subj):
        while True:
            pred = self.verb()
            self.object_list(subj, pred)
            if self.peek()[0] == "punct" and self.peek()[1] == ";":
                while self.peek()[0] == "punct" and self.peek()[1] == ";":
                    self.take()
                k, v, _ = self.peek()
                if k == "punct" and v in ".]":
                    return
                continue
            return

    def verb(self) -> str:
        k, v, line = self.take()
        if k == "word" and v == "a":
            return RDF + "type"
        if k in ("iri", "pname"):
            return self.iri_of(k, v, line)
        raise TurtleError(f"line {line}: expected a predicate, found {v!r}")

    def object_list(self, subj, pred):
        self.emit(subj, pred, self.object())
        while self.peek()[0] == "punct" and self.peek()[1] == ",":
            self.take()
            self.emit(subj, pred, self.object())

    def object(self):
        k, v, line = self.take()
        if k in ("iri", "pname"):
            return self.iri_of(k, v, line), "iri", "", ""
        if k == "bnode":
            return self.label(v), "bnode", "", ""
        if k == "punct" and v == "[":
            n = self.bnode_props()
            return n[0], "bnode", "", ""
        if k == "punct" and v == "(":
            n = self.collection()
            return n[0], n[1], "", ""
        if k in ("str", "long"):
            body = v[3:-3] if k == "long" else v[1:-1]
            text = _unescape(body)
            nk, nv, nline = self.peek()
            if nk == "lang":
                self.take()
                return text, "literal", RDF + "langString", nv[1:].lower() if self.lower_tags else nv[1:]
            if nk == "dtmark":
                self.take()
                dk, dv, dline = self.take()
                if dk not in ("iri", "pname"):
                    raise TurtleError(f"line {dline}: expected a datatype IRI")
                return text, "literal", self.iri_of(dk, dv, dline), ""
            return text, "literal", XSD + "string", ""
        if k == "num":
            if "e" in v.lower():
                return v, "literal", XSD + "double", ""
            return v, "literal", XSD + ("decimal" if "." in v else "integer"), ""
        if k == "word" and v in ("true", "false"):
            return v, "literal", XSD + "boolean", ""
        raise TurtleError(f"line {line}: expected an object, found {v!r}")

    def emit(self, subj, pred, obj):
        self.out.append((subj[0], pred, obj[0], obj[1], obj[2], obj[3]))


def parse_document(text: str, path: str, lower_tags: bool = True, out=None):
    """Triples of one Turtle document; raises TurtleError on a syntax error.

    Language tags are lower-cased unless `lower_tags` is false. Triples are
    appended to `out`, a new list by default, which is returned.
    """
    scope = "d" + hashlib.sha1(path.encode("utf-8")).hexdigest()
    out = [] if out is None else out
    parser = _Parser(text, scope, lower_tags, out)
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 5 * (text.count("[") + text.count("(")))  # nesting may be as deep as there are brackets
    try:
        parser.parse()
    except ValueError:
        for _ in parser.tokens:  # text that is no token is reported before any other error
            pass
        raise
    finally:
        sys.setrecursionlimit(limit)
    return out


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.bool_() if f.dataType == T.BooleanType() else pa.string() for f in PARSE_SCHEMA.fields]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], PARSE_SCHEMA.names)


def _compressed(batch: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


class _PackedTriples:
    """Triples of one document, which are kept until its end shows whether it is valid.

    Whole batches of them are packed and compressed, which takes a small part of the memory of its text.
    """

    def __init__(self, path: str):
        self.path = path
        self.rows: list[tuple] = []
        self.packed: list[pa.Buffer] = []

    def append(self, triple: tuple):
        self.rows.append((self.path, None, None, *triple))
        if len(self.rows) == BATCH_TRIPLES:
            self.packed.append(_compressed(_packed(self.rows)))
            self.rows = []

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The whole batches, one at a time."""
        for buffer in self.packed:
            yield from pa.ipc.open_stream(buffer)


def _parse_batches(batches: Iterator[pa.RecordBatch], lower_tags: bool = True) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            path = path.as_py()
            found = _PackedTriples(path)
            try:
                parse_document(content.as_py() or "", path, lower_tags, found)
            except (TurtleError, ValueError, IndexError) as exc:
                rows.append((path, False, str(exc), None, None, None, None, None, None))
                continue
            yield from found.batches()
            rows.append((path, True, None, None, None, None, None, None, None))
            rows.extend(found.rows)
            if len(rows) >= BATCH_TRIPLES:
                yield _packed(rows)
                rows = []
        if rows:
            yield _packed(rows)


def parse_documents(docs: DataFrame, lower_tags: bool = True) -> DataFrame:
    """Decode a (path, content) table: one status row per document (s null) and its triples.

    Decoding is CPU-bound, so documents are spread over at least as many
    tasks as the cluster has cores before they are decoded. The session's Arrow
    batches are limited to BATCH_BYTES, so that Python's memory depends on the
    longest document and not on how many a task gets.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    docs = docs.select("path", "content")
    spread = max(docs.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism)
    docs = docs.repartition(spread, "path")
    return docs.mapInArrow(partial(_parse_batches, lower_tags=lower_tags), PARSE_SCHEMA)


def syntax_audit(parsed: DataFrame) -> DataFrame:
    """One (path, ok, error) row per document from `parse_documents` output."""
    return parsed.where(F.col("s").isNull()).select("path", "ok", "error")


def ingested_triples(parsed: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct triples of the documents that parsed.

    With `strict`, any invalid document fails the whole load.
    """
    if strict:
        bad = syntax_audit(parsed).where(~F.col("ok"))
        if not bad.isEmpty():
            names = [r.path for r in bad.select("path").orderBy("path").limit(20).collect()]
            raise TurtleError("invalid Turtle documents: " + ", ".join(names))
    return parsed.where(F.col("s").isNotNull()).select("s", "p", "o", "o_kind", "o_dt", "o_lang").distinct()
