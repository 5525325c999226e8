"""Personal data in texts: exact patterns, and a trained sequence model for what they miss."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankwatch.llm.entity_model import ChainModel, train
from bankwatch.llm.texts import documents, per_text

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@=_+]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'.,;:!?()[]<>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each ``@``, its local part to the left and its domain to the right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each pattern's matches that pass its check, by start, then kind."""
    out = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            out.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            out.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((*m.span(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_examples(seed: int = 7, count: int = 300) -> list[tuple[list[str], list[int]]]:
    """A small labelled table, made up by rule: words of a sentence, and 0, or 2k + 1 and 2k + 2 where
    personal data of kind k begins and goes on."""
    rng = random.Random(seed)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def word(low=2, high=10):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=rng.randint(low, high)))

    def code(n, letters="0123456789abcdef"):
        return "".join(rng.choices(letters, k=n))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    made = {
        "email": [lambda: f"{word()}.{digits(2)}@{word()}.example.com", lambda: f"{word()}@{word()}.org", lambda: f"{word()}_{word()}@{word()}.net"],
        "ip": [lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))],
        "card": [lambda: "4" + digits(15), lambda: " ".join(digits(4) for _ in range(4)), lambda: "-".join(digits(4) for _ in range(4))],
        "phone": [lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
                  lambda: f"+{digits(2)} {digits(2)} {digits(4)} {digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"],
        "secret": [lambda: f"password={code(18)}", lambda: f'token = "{code(40)}"', lambda: "AKIA" + code(16, upper),
                   lambda: f"api_key={code(32)}", lambda: f"secret = {code(24)}"],
        None: [lambda: digits(rng.randint(1, 4)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(2)},{digits(2)}",
               lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"{digits(2)}%",
               lambda: f"x = {digits(2)}", lambda: f"{digits(6)}", lambda: f"{word()}{digits(1)}", lambda: f"{digits(2)}:{digits(2)}",
               lambda: f"{word()}_{word()}", lambda: f"{word()}={word()}", lambda: f"{digits(1)} + {digits(1)}", lambda: f"@{word()}",
               lambda: word(), lambda: word().upper() + "!!"],
    }
    out = []
    for _ in range(count):
        words, labels = [], []
        for part in range(rng.randint(1, 3)):
            for _ in range(rng.randint(1, 4)):
                plain = word(1, 14)
                words.append(rng.choice([plain, plain.capitalize(), plain + ",", plain + "."]))
                labels.append(0)
            kind = rng.choice([*KINDS, None, None, None])
            found = rng.choice(made[kind])().split()
            found[-1] += rng.choice(["", "", "", ".", ","])
            words += found
            first = 2 * KINDS.index(kind) + 1 if kind else 0
            labels += [first] + [first + 1 if kind else 0] * (len(found) - 1)
        words.append(word())
        labels.append(0)
        out.append((words, labels))
    return out


def train_model(examples: list[tuple[list[str], list[int]]] | None = None) -> ChainModel:
    examples = examples or labelled_examples()
    return train([w for w, _ in examples], [l for _, l in examples], 2 * len(KINDS) + 1)


class SpanFinder:
    """All spans of personal data in texts, patterns first; the model adds what overlaps none of them."""

    def __init__(self, model: ChainModel):
        self.model = model

    def _sentences(self, text: str) -> Iterator[list[re.Match]]:
        """The runs of words that the model labels: words with digits or signs, and two on each side.

        All others are plain words among plain words, which are outside by definition, so a text falls
        into runs that are decoded on their own.
        """
        words = list(_WORD.finditer(text))
        wanted = np.array([bool(_HINT.search(w[0])) for w in words])
        near = np.convolve(wanted, np.ones(5, dtype=int), "same") > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
        for a, b in edges.reshape(-1, 2):
            yield words[a:b]

    def spans(self, texts: list[str]) -> list[tuple[list, list]]:
        """For each text the patterns' spans, and all spans."""
        base = [pattern_spans(t) if _HINT.search(t) else [] for t in texts]
        runs = [(i, run) for i, t in enumerate(texts) if _HINT.search(t) for run in self._sentences(t)]
        added: dict[int, list] = {}
        for (i, run), labels in zip(runs, self.model.decode([[w[0] for w in run] for _, run in runs])):
            at = 0
            while at < len(run):
                end = at + 1
                if labels[at]:
                    kind = (labels[at] - 1) // 2
                    while end < len(run) and labels[end] == 2 * kind + 2:
                        end += 1
                    found = texts[i][run[at].start() : run[end - 1].end()]
                    start = run[at].start() + len(found) - len(found.lstrip(_EDGES.replace("(", "")))
                    stop = start + len(texts[i][start : run[end - 1].end()].rstrip(_EDGES))
                    if start < stop and all(stop <= a or b <= start for a, b, _ in base[i]):
                        added.setdefault(i, []).append((start, stop, KINDS[kind]))
                at = end
        return [(b, sorted(b + added.get(i, []), key=lambda s: (s[0], KINDS.index(s[2])))) for i, b in enumerate(base)]


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: ChainModel | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of the patterns' spans, their SHA-256 digest, and all ``spans`` for every row.

    Spans are ``kind:start:end`` in code points, by start. NULL and empty texts have none; repeated
    rows are searched each.
    """
    model = model or train_model()

    def make():
        finder = SpanFinder(model)

        def rows(texts):
            for base, spans in finder.spans(texts):
                kinds = [kind for _, _, kind in base]
                yield (*map(kinds.count, PATTERN_KINDS), hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans))

        return rows

    columns = ", ".join(f"n_{kind} bigint" for kind in PATTERN_KINDS) + ", base_sha256 string, spans string"
    return per_text(docs, make, columns, id_column, text_column, together=True)


def redact(docs: DataFrame, model: ChainModel | None = None, text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with each span of personal data in the text replaced by ``[KIND]``.

    Overlapping spans become one, named for the first. A NULL text becomes empty.
    """
    model = model or train_model()

    def make():
        finder = SpanFinder(model)

        def rows(texts):
            for text, (_, spans) in zip(texts, finder.spans(texts)):
                parts, done = [], 0
                for start, end, kind in spans:
                    if start >= done:
                        parts += text[done:start], f"[{kind.upper()}]"
                    done = max(done, end)
                yield "".join(parts) + text[done:],

        return rows

    others = [c for c in docs.columns if c != text_column]
    return per_text(docs.withColumn("_all", F.lit(0)), make, "_redacted string", "_all", text_column, tuple(others), together=True).select(
        *[F.col("_redacted").alias(c) if c == text_column else F.col(c) for c in docs.columns])


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the texts of ``documents``."""
    return find_personal_data(documents(spark, folder))
