"""Finding secrets in text by known patterns and by formats learned from them.

Three patterns find assigned values, cloud access keys and long hexadecimal
strings.  What they match in all documents labels the credentials from which
formats are inferred: the strings form a prefix tree over character
classes, and states whose futures are statistically compatible are merged into
a small probabilistic automaton for each kind.  Every other long string is
then scored by its likelihood under these automata, against one learned from
the documents' ordinary strings, and reported when it has the format of a secret.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from moatline.llm.texts import read_table, slices, stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]{16,}")
#: Strings that can be a secret without being assigned; they are as long as the shortest assigned value.
CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{12,}")
#: Access keys and hexadecimal strings of the wanted lengths lie inside one of these.
RUN = re.compile("[A-Za-z0-9+/_.=-]{16,}")
#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "format")
#: Distinct strings of each kind from which formats are learned.
SAMPLE_STRINGS = 4_000
#: Longer strings teach no format; they are still scored.
LONGEST_TAUGHT = 1_000
#: Least mean log-likelihood ratio per character from which a string has a secret's format.
MIN_RATIO = 0.5
#: Confidence of the compatibility test, and the chance left for a class never seen in a state.
ALPHA, UNSEEN = 0.05, 1e-4

#: Character classes: digits, a-f, other lower case, upper case; other characters stand for themselves.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                         **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
                         **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})
END = ""

Span = tuple[str, int, int]
#: ``automaton[state][character class] = (log chance, next state)``; state 0 is the start.
Automaton = list[dict[str, tuple[float, int]]]


def base_spans(text: str) -> list[Span]:
    """Spans of the three patterns; matches that are too short are dropped."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    for run in RUN.finditer(text):
        spans += [("access", *m.span()) for m in ACCESS.finditer(text, *run.span()) if len(m[0]) >= 18]
        spans += [("hex", *m.span()) for m in HEX.finditer(text, *run.span())]
    return spans


class State:
    """A state of the prefix tree: how many strings pass on by each class, or end here."""

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, State] = {}


def prefix_tree(strings: list[str]) -> State:
    root = State()
    for string in strings:
        state = root
        for c in string.translate(CLASSES):
            state.counts[c] += 1
            state = state.next.setdefault(c, State())
        state.counts[END] += 1
    return root


def compatible(a: State, b: State) -> bool:
    """Whether both states, and all states that follow both, could have the same chances (Hoeffding bound)."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        n, m = a.counts.total(), b.counts.total()
        if not n or not m:
            continue
        bound = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
        if any(abs(a.counts[c] / n - b.counts[c] / m) > bound for c in a.counts.keys() | b.counts.keys()):
            return False
        pairs += [(a.next[c], b.next[c]) for c in a.next.keys() & b.next.keys()]
    return True


def fold(into: State, other: State) -> None:
    """Add the counts of ``other`` and of all that follows it to ``into``."""
    pairs = [(into, other)]
    while pairs:
        into, other = pairs.pop()
        if into is other:
            continue
        into.counts.update(other.counts)
        for c, state in other.next.items():
            if c in into.next:
                pairs.append((into.next[c], state))
            else:
                into.next[c] = state


def infer(strings: list[str]) -> Automaton:
    """Merge the strings' prefix tree into a probabilistic automaton."""
    root = prefix_tree(strings)
    settled, border = [root], [(root, c) for c in sorted(root.next)]
    while border:
        parent, c = border.pop(0)
        state = parent.next[c]
        if any(state is s for s in settled):
            continue
        twin = next((s for s in settled if compatible(s, state)), None)
        if twin is None:
            settled.append(state)
            border += [(state, d) for d in sorted(state.next)]
        else:
            parent.next[c] = twin
            fold(twin, state)
            known = {id(s) for s in settled}
            border += [(s, d) for s in settled for d in sorted(s.next)
                       if id(s.next[d]) not in known and not any(p is s and d == e for p, e in border)]
    number = {id(s): i for i, s in enumerate(settled)}
    return [{c: (log(n / s.counts.total()), number[id(s.next[c])] if c in s.next else 0) for c, n in s.counts.items()}
            for s in settled]


def likelihood(string: str, automaton: Automaton) -> float:
    """Mean log chance per character; an unseen class is improbable and restarts the automaton."""
    state, total = 0, 0.0
    for c in [*string.translate(CLASSES), END]:
        chance, state = automaton[state].get(c, (log(UNSEEN), 0))
        total += chance
    return total / (len(string) + 1)


def untouched(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Candidate strings that share no character with any of ``spans``, in one walk along both."""
    places, at, reach = sorted((a, b) for _, a, b in spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(places) and places[at][0] < m.end():
            reach = max(reach, places[at][1])
            at += 1
        if reach <= m.start():
            yield m


def labelled_strings(text: str) -> set[tuple[str, str]]:
    """The kind and the text of each secret that the patterns find, and of each other long string."""
    spans = base_spans(text)
    found = {(k, ASSIGNED.match(text, a)[2] if k == "assign" else text[a:b]) for k, a, b in spans}
    found |= {("ordinary", m[0]) for m in untouched(text, spans)}
    return {(k, s) for k, s in found if len(s) <= LONGEST_TAUGHT}


def learn_formats(documents: DataFrame) -> list[Automaton]:
    """Automata of ordinary strings (first) and of each kind of secret found in any document.

    All documents are searched.  Each automaton is learned from at most
    ``SAMPLE_STRINGS`` distinct strings, those with the lowest hashes; every
    task passes on only its own lowest, which include all that can be chosen.
    Empty when no document has a secret, or nothing else to compare with.
    """
    def run(batches):
        lowest: dict[str, set[tuple[int, str]]] = {}
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0):
                    for kind, string in labelled_strings(text.as_py() or ""):
                        lowest.setdefault(kind, set()).add((xxh3_64_intdigest(string) >> 1, string))
                for kind, found in lowest.items():
                    if len(found) > 2 * SAMPLE_STRINGS:
                        lowest[kind] = set(nsmallest(SAMPLE_STRINGS, found))
        rows = [(kind, *f) for kind, found in lowest.items() for f in nsmallest(SAMPLE_STRINGS, found)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "hash", "string"])

    rows = stored(documents.select("text").mapInArrow(run, "kind string, hash long, string string").distinct(), "labelled-strings")
    strings = {}
    for kind in ("ordinary", *KINDS[:3]):
        found = rows.where(F.col("kind") == kind).orderBy("hash", "string").limit(SAMPLE_STRINGS).collect()
        if found:
            strings[kind] = [r["string"] for r in found]
    if "ordinary" not in strings or len(strings) < 2:
        return []
    return [infer(strings.pop("ordinary")), *(infer(strings[k]) for k in sorted(strings))]


def all_spans(text: str | None, formats: list[Automaton]) -> list[Span]:
    """Base spans and strings of a learned format that no base span touches, in order."""
    if not text:
        return []
    spans = base_spans(text)
    scored = [("format", *m.span()) for m in (untouched(text, spans) if formats else ())
              if max(likelihood(m[0], f) for f in formats[1:]) - likelihood(m[0], formats[0]) >= MIN_RATIO]
    return sorted(spans + scored, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, formats: list[Automaton]) -> Column:
    """Array of ``(kind, start, end)`` in code points, the end exclusive; empty for null and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t.as_py(), formats)] for t in texts], kind)
    return run(text)


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret replaced by ``mark`` and ``n_chars`` counted anew; other columns stay."""
    formats = learn_formats(documents)

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            text, done, parts = t.as_py(), 0, []
            for _, start, end in all_spans(text, formats):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            rows.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(rows, pa.string())

    clean = documents.withColumn("text", run("text"))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(documents.schema["n_chars"].dataType))
    return clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", secret_spans(F.col("text"), learn_formats(documents)).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(listed(F.filter("s", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"), count("format"))
