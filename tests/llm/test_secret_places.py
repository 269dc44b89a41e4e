"""Places of secrets against a plain search, on made-up credentials, and in very long texts."""

import random
import re
import time

from moatline.llm import secretscan

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGNED, text, re.I | re.A) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_spans_equal_a_plain_search():
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", '"', ":", " = ", "AKIA", "QWERTY12345", "0123456789abcdef", "é", " ", "\n", "x/+_", "ab12", "deadbeef"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert secretscan.all_spans(text, []) == plain_spans(text)
        spans = plain_spans(text)
        free = [m.span() for m in secretscan.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for _, a, b in spans)]
        assert [m.span() for m in secretscan.untouched(text, spans)] == free


def test_a_long_list_of_checksums_takes_seconds():
    lines = "\n".join(f"{i * 2654435761 % 2 ** 128:032x}  file-number-{i}.tar" for i in range(180_000))
    formats = [secretscan.infer(["file-number-12.tar", "some-other-name.txt"]), secretscan.infer(["abcdef0123456789"])]
    start = time.perf_counter()
    assert len(lines) > 9_000_000 and len(secretscan.base_spans(lines)) == 180_000
    assert sum(k == "hex" for k, *_ in secretscan.all_spans(lines, formats)) == 180_000
    assert secretscan.labelled_strings(lines) and time.perf_counter() - start < 60
