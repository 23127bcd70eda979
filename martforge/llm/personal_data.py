"""Personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans.  A character-level bidirectional LSTM with
a CRF over its tags adds what they miss: phone numbers without a plus sign, card
numbers with dots, addresses written so that robots skip them, numbers that run
into one another.  It is trained here in numpy, from the spans that the patterns
find and from the same places with the span written in such another form, or
with a date or plain number instead.  Every kind of span holds a digit or an at
sign, so only the text around those characters is tagged, in overlapping windows;
where windows disagree, the one in whose middle a character lies decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common

KINDS = ("email", "ip", "card", "phone")
#: Labelled windows the tagger is trained on at most, those of smallest hash.
TRAINING_WINDOWS = 1500
#: Merged samples from which the driver takes the training windows.
MERGED_SAMPLES = 32
#: Characters tagged at once, and how far apart windows start.
WINDOW, STRIDE = 64, 32
#: Characters around a digit or at sign that are tagged with it.
CONTEXT = 24
#: Windows tagged together.
TAGGED_AT_ONCE = 2048

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_DIGITS = re.compile("[0-9]")
_PHONE_CHARACTERS = re.compile(r"[+(]?[0-9][\x20().0-9/-]+[0-9]")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind number, start, end) that the patterns give, by kind and start."""
    if not _TRIGGER.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.findall(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span can be of its kind, however it is written."""
    digits = "".join(_DIGITS.findall(text))
    if kind == 0:
        return "@" in text and "." in text
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    # A bare run of digits may number anything.
    return 9 <= len(digits) <= 15 and len(digits) < len(text) and _PHONE_CHARACTERS.fullmatch(text) is not None


def other_forms(kind: int, text: str) -> list[str]:
    """Ways to write a span that the patterns do not know."""
    if kind == 0:
        return [text.replace(".", "[.]"), text.replace("@", " @ "), text.replace("@", "(@)")]
    if kind == 1:
        return [text.replace(".", "[.]"), text.replace(".", " . "), text.replace(".", "(.)")]
    digits = "".join(_DIGITS.findall(text))
    if kind == 2:
        return [mark.join(re.findall("[0-9]{1,4}", digits)) for mark in "./_"]
    groups = re.findall("[0-9]+", text)
    local = groups[1:] if len(groups) > 2 else groups
    return [re.sub(r"^\+[0-9]+[\x20.-]*", "", text), ".".join(local), "00" + " ".join(groups), "/".join(local), "-".join(local),
            "+" + "/".join(groups)]


def decoys(text: str) -> list[str]:
    """Dates, amounts and plain numbers of the digits of a span."""
    digits = ("".join(_DIGITS.findall(text)) + "4071926358")[:12]
    month, day = 1 + int(digits[2:4]) % 12, 1 + int(digits[4:6]) % 28
    return [f"20{digits[:2]}-{month:02}-{day:02} {digits[6]}:{int(digits[7:9]) % 60:02}", f"{int(digits[:10]) + 10**9:,}", digits,
            f"{digits[:5]}.{digits[5:9]}", f"{day:02}.{month:02}.20{digits[:2]}"]


def rewritten(piece: str, tags: bytes) -> Iterator[tuple[str, np.ndarray]]:
    """The window with its whole spans in another form, with decoys in their place, and run together."""
    spans = [(k, a, b) for k, a, b in _runs(np.frombuffer(tags, np.uint8)) if a > 0 and b < len(piece)]
    if not spans:
        return
    pick = common.xxhash.xxh3_64_intdigest(piece)

    def replaced(change) -> tuple[str, np.ndarray]:
        text, found, end = "", [], 0
        for kind, a, b in spans:
            text += piece[end:a]
            for k, new in change(kind, piece[a:b]):
                if k is not None:
                    found.append((k, len(text), len(text) + len(new)))
                text += new
            end = b
        text = (text + piece[end:])[:WINDOW]
        return text, tag_window(found, 0, WINDOW)

    def choose(forms: list[str]) -> str:
        return forms[pick % len(forms)]

    yield replaced(lambda kind, text: [(kind, choose(other_forms(kind, text)))])
    if pick % 2:
        yield replaced(lambda _, text: [(None, choose(decoys(text)))])
    else:
        number = f"+{pick % 89 + 1} {pick // 89 % 900 + 100} {pick // 10**6 % 900 + 100}-{pick // 10**9 % 9000 + 1000}"
        yield replaced(lambda kind, text: [(3, number), (None, " "), (kind, text)] if kind == 2 else [(kind, text)])


def windows(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over all text near a digit or at sign."""
    out, region = [], None
    for m in chain(_TRIGGER.finditer(text), [None]):
        if region and (m is None or m.start() - CONTEXT > region[1]):
            start, end = region
            while True:
                out.append((start, min(start + WINDOW, end)))
                if start + WINDOW >= end:
                    break
                start += STRIDE
            region = None
        if m:
            region = (region[0] if region else max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT))
    return out


def encode(pieces: list[str]) -> np.ndarray:
    """ASCII codes, 1 for other characters, 0 for padding."""
    out = np.zeros((len(pieces), WINDOW), np.int64)
    for row, piece in zip(out, pieces, strict=True):
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        row[:len(codes)] = np.where((codes > 1) & (codes < 128), codes, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool = False):
    """Hidden states for inputs of shape (time, batch, size); with ``keep`` also what the backward pass needs."""
    size = u.shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    out, memory, pre = [], [], x @ w + b
    for step in pre:
        z = step + h @ u
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        last_h, last_c = h, c
        c = f * c + i * new
        t = np.tanh(c)
        h = o * t
        out.append(h)
        if keep:
            memory.append((i, f, o, new, t, last_h, last_c))
    return np.stack(out), memory


def _lstm_back(grad: np.ndarray, x: np.ndarray, w: np.ndarray, u: np.ndarray, memory: list):
    """Gradients of inputs, w, u and b from those of the hidden states."""
    dz = np.zeros((*grad.shape[:2], 4 * u.shape[0]), np.float32)
    du, dh, dc = np.zeros_like(u), 0.0, 0.0
    for step in range(len(grad) - 1, -1, -1):
        i, f, o, new, t, last_h, last_c = memory[step]
        dh = dh + grad[step]
        dc = dc + dh * o * (1 - t * t)
        dz[step] = np.concatenate([dc * new * i * (1 - i), dc * last_c * f * (1 - f), dh * t * o * (1 - o),
                                   dc * i * (1 - new * new)], axis=1)
        du += last_h.T @ dz[step]
        dh, dc = dz[step] @ u.T, dc * f
    flat = dz.reshape(-1, dz.shape[2])
    return dz @ w.T, x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(axis=0)


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    most = scores.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(scores - most).sum(axis=axis))


@dataclass
class Tagger:
    """Tags: 0 outside, 1 + 2k first character of kind k, 2 + 2k further ones."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 20, embedding: int = 12, seed: int = 7) -> Tagger:
        draw = np.random.default_rng(seed)
        tags = 1 + 2 * len(KINDS)
        shapes = {"e": (128, embedding), "wf": (embedding, 4 * hidden), "uf": (hidden, 4 * hidden), "bf": (4 * hidden,),
                  "wb": (embedding, 4 * hidden), "ub": (hidden, 4 * hidden), "bb": (4 * hidden,),
                  "v": (2 * hidden, tags), "c": (tags,), "t": (tags, tags)}
        return cls({k: (draw.normal(0, 0.5 if k == "e" else 0.2, s) * (len(s) > 1)).astype(np.float32)
                    for k, s in shapes.items()})

    def _states(self, codes: np.ndarray, keep: bool = False):
        x = self.p["e"][codes.T]
        ahead, kept_f = _lstm(x, self.p["wf"], self.p["uf"], self.p["bf"], keep)
        back, kept_b = _lstm(x[::-1], self.p["wb"], self.p["ub"], self.p["bb"], keep)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return x, both, both @ self.p["v"] + self.p["c"], kept_f, kept_b

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """Most likely tag sequence of each window."""
        scores = self._states(codes)[2]
        best, came = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.p["t"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + step
        path, rows = [best.argmax(axis=1)], np.arange(len(codes))
        for step in reversed(came):
            path.append(step[rows, path[-1]])
        return np.stack(path[::-1], axis=1)

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the true tags, and its gradients."""
        x, both, scores, kept_f, kept_b = self._states(codes, True)
        steps, n, tags = scores.shape
        t, rows, y = self.p["t"], np.arange(n), truth.T
        ahead, back = [scores[0]], [np.zeros((n, tags), np.float32)]
        for step in scores[1:]:
            ahead.append(_total(ahead[-1][:, :, None] + t, 1) + step)
        for step in scores[:0:-1]:
            back.append(_total(t + (step + back[-1])[:, None, :], 2))
        back.reverse()
        norm = _total(ahead[-1], 1)
        gold = sum(scores[s, rows, y[s]] for s in range(steps)) + sum(t[y[s - 1], y[s]] for s in range(1, steps))
        ds = np.exp(np.stack(ahead) + np.stack(back) - norm[:, None])
        dt = np.zeros_like(t)
        for s in range(1, steps):
            dt += np.exp(ahead[s - 1][:, :, None] + t + (scores[s] + back[s])[:, None, :] - norm[:, None, None]).sum(axis=0)
            np.add.at(dt, (y[s - 1], y[s]), -1)
        for s in range(steps):
            ds[s, rows, y[s]] -= 1
        ds, dt, g = (ds / n).astype(np.float32), dt / n, {}
        dboth, half = ds @ self.p["v"].T, both.shape[2] // 2
        g["v"], g["c"], g["t"] = both.reshape(-1, 2 * half).T @ ds.reshape(-1, tags), ds.sum(axis=(0, 1)), dt
        dx, g["wf"], g["uf"], g["bf"] = _lstm_back(dboth[:, :, :half], x, self.p["wf"], self.p["uf"], kept_f)
        dr, g["wb"], g["ub"], g["bb"] = _lstm_back(dboth[::-1, :, half:], x[::-1], self.p["wb"], self.p["ub"], kept_b)
        g["e"] = np.zeros_like(self.p["e"])
        np.add.at(g["e"], codes.T, dx + dr[::-1])
        return float((norm - gold).mean()), g

    def fit(self, codes: np.ndarray, truth: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> Tagger:
        """Adam over shuffled batches."""
        draw = np.random.default_rng(3)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(codes))
            for at in range(0, len(order), batch):
                step += 1
                rows = order[at:at + batch]
                for k, g in self.gradients(codes[rows], truth[rows])[1].items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * change).astype(np.float32)
        return self


def tag_window(spans: list[Span], start: int, end: int) -> np.ndarray:
    """True tags of the characters of one window."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, a, b in spans:
        lo, hi = max(a, start), min(b, end)
        if lo < hi:
            tags[lo - start:hi - start] = 2 + 2 * kind
            if a >= start:
                tags[a - start] = 1 + 2 * kind
    return tags


def train_tagger(docs: DataFrame, limit: int = TRAINING_WINDOWS) -> Tagger:
    """Train on up to ``limit`` windows of ``docs`` (``text``) labelled by the patterns, and their rewritten forms.

    Without any the tagger stays untrained and finds nothing.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches):
            pieces, tags = [], []
            for text in batch["text"].to_pylist():
                if text and _TRIGGER.search(text):
                    spans = pattern_spans(text)
                    for start, end in windows(text):
                        pieces.append(text[start:end])
                        tags.append(tag_window(spans, start, end).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(tags, pa.binary())],
                                             names=["piece", "tags"])

    order = [F.xxhash64("piece"), F.col("piece"), F.col("tags")]
    labelled = (docs.select("text").mapInArrow(label, "piece string, tags binary")
                    .withColumn("merged", F.spark_partition_id() % MERGED_SAMPLES))
    # Tasks' samples are merged on the executors first, so what the driver reads doesn't grow with the corpus.
    place = F.row_number().over(Window.partitionBy("merged").orderBy(*order))
    rows = (labelled.withColumn("place", place).filter(F.col("place") <= limit)
                    .orderBy(*order).limit(limit).select("piece", "tags").collect())
    return taught([(r.piece, bytes(r.tags)) for r in rows])


def taught(windows: list[tuple[str, bytes]]) -> Tagger:
    """A tagger trained on labelled windows and on their rewritten forms."""
    tagger = Tagger.new()
    examples = [(piece, np.frombuffer(tags, np.uint8)) for piece, tags in windows]
    examples += [new for piece, tags in windows for new in rewritten(piece, tags)]
    if examples:
        tagger.fit(encode([piece for piece, _ in examples]), np.stack([tags for _, tags in examples]).astype(np.int64))
    return tagger


def added_spans(texts: list[str], base: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans the tagger finds beside the base ones of each text."""
    places = ((row, start, end) for row, text in enumerate(texts) for start, end in windows(text))
    tags: dict[int, np.ndarray] = {}
    margins: dict[int, np.ndarray] = {}
    while part := list(islice(places, TAGGED_AT_ONCE)):
        found = tagger.tags(encode([texts[row][start:end] for row, start, end in part])).astype(np.uint8)
        for (row, start, end), new in zip(part, found, strict=True):
            if row not in tags:
                tags[row], margins[row] = np.zeros(len(texts[row]), np.uint8), np.full(len(texts[row]), -1, np.int8)
            inside = np.arange(end - start)
            middle = np.minimum(inside, inside[::-1])
            closer = start + np.flatnonzero(middle >= margins[row][start:end])
            margins[row][closer], tags[row][closer] = middle[closer - start], new[closer - start]
    out: list[list[Span]] = [[] for _ in texts]
    for row, decided in tags.items():
        taken = np.zeros(len(decided), bool)
        for _, start, end in base[row]:
            taken[start:end] = True
        for kind, start, end in _runs(decided):
            piece = texts[row][start:end]
            start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
            if not taken[start:end].any() and plausible(kind, piece.strip()):
                out[row].append((kind, start, end))
    return out


def _runs(tags: np.ndarray) -> Iterator[Span]:
    """Spans of one kind in neighbouring characters."""
    run = None
    for at in map(int, np.flatnonzero(tags)):
        kind, begins = (int(tags[at]) - 1) // 2, tags[at] % 2
        if run and (kind != run[0] or at != run[2] or begins):
            yield run
            run = None
        run = (kind, run[1] if run else at, at + 1)
    if run:
        yield run


SPAN_COLUMNS = [T.StructField(name, T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))
    for name in ("base_spans", "spans")]


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (by pattern) and ``spans`` (all) to ``docs``, each by kind and start.

    Offsets count code points of ``text``, ends excluded.  Null and empty texts have none.  Columns so
    named are replaced, all others kept, as are repeated rows.
    """
    common.require(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t or "" for t in batch["text"].to_pylist()]
        base = [pattern_spans(t) for t in texts]
        every = [sorted(b + a) for b, a in zip(base, added_spans(texts, base, shared.value), strict=True)]
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in spans], kind)
                for spans in (base, every)]

    return common.add_columns(docs, compute, SPAN_COLUMNS)


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in square brackets; columns and rows stay."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            parts, end = [], 0
            for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= end:
                    parts += [text[end:span["start"]], f"[{span['kind'].upper()}]"]
                end = max(end, span["end"])
            texts.append("".join(parts) + text[end:] if parts else text)
        return [pa.array(texts, pa.string())]

    return common.add_columns(find_personal_data(docs, tagger), compute, [docs.schema["text"]]).select(*docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of those spans, and all spans found."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
