"""Find personal data, and label its repeats alike with a skip-chain CRF.

Patterns with checks (part ranges, digit counts, Luhn sums) find whole e-mail
addresses, IP addresses, card and phone numbers. What they miss is the second
mention: a phone number without its country code, an address without its
domain. A conditional random field finds those. Its nodes are the tokens with
digits or ``@``, and words equal to the name of an address in the same text; so
a common word is masked too where it names an address, as in ``info@``. A name
of one letter is no mention, or each "a" could be one. Tokens that a check has
refused, such as a card number with a wrong sum, stay out.

Neighbouring tokens share a potential. Tokens with one key (trailing digits or
name) share another, wherever they stand: a skip edge joins each to the first
found entity with its key or, where the patterns found none, to the first token.
Such edges close loops, so messages go round until they settle. Found entities
are fixed; all other labels depend on each other. A number that is written once
in a telling way and once in a plain one thus gets one label.

The potentials are fitted to all texts, whose labels are the patterns' own
findings. Tokens that repeat a found number teach what else numbers of their
shape may be where no pattern fits.

Odd rows: a null text is read as an empty one and has no spans; repeated rows
are read one by one; an empty table gives no rows.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, with_row

KINDS = ["email", "ip", "card", "phone"]
EMAIL, OTHER = 0, len(KINDS)
MIN_KEY = 7
# The least share of a label in a shape: patterns that miss a shape don't rule it out.
LEAST = 0.02
# Equal keys are rarely chance, also where no entity is written out twice: so many agreeing pairs are assumed.
AGREEING = 1_000
# So many more plain tokens of a shape are assumed than were seen, or one repeated number could mark a rare shape.
PLAIN = 20
# Neighbours change the odds of a label by this factor at most, to either side.
NEAR = np.exp(0.5)
# Messages have settled when none changes by more; neighbours are weak evidence, so few texts need many rounds.
SETTLED = 1e-3
MOST_ROUNDS = 200

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[\w.%+-]+")
TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*(?:[ -][0-9][0-9().-]*)*")

Span = tuple[int, int, int]  # start, end, place in KINDS


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    """Each ``@`` with a domain after it takes the name before it, up to the last address."""
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in NAME:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last, 0


def find_numbers(text: str) -> tuple[list[Span], list[Span]]:
    """IP addresses, cards and phones, and apart from them what a check refused."""
    good, refused = [], []
    for m in IP.finditer(text):
        fits = all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))
        (good if fits else refused).append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11:
            digits = re.sub("[ -]", "", m[0])
            if len(digits) > 11:
                (good if len(digits) < 20 and passes_luhn(digits) else refused).append((*m.span(), 2))
    for m in PHONE.finditer(text) if "+" in text else ():
        fits = 9 <= sum(c.isdigit() for c in m[0]) <= 15
        (good if fits else refused).append((*m.span(), 3))
    return good, refused


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    good, refused = find_numbers(text)
    return sorted(good + (list(find_emails(text)) if "@" in text else []), key=by_start_and_kind), refused


def by_start_and_kind(span: Span) -> tuple[int, int]:
    """The order in which spans are listed; kinds rank as in ``KINDS``."""
    return span[0], span[2]


def key_of(token: str) -> str:
    """What two mentions of the same number have in common; empty if too short."""
    digits = re.sub("[^0-9]", "", token)
    return digits[-MIN_KEY:] if len(digits) >= MIN_KEY else ""


def words_of(text: str) -> Iterator[tuple[int, int, str]]:
    """Where words are that could name an address, and the words in small letters."""
    for m in WORD.finditer(text):
        if len(word := m[0].strip("._%+-")) > 1:
            start = m.start() + m[0].find(word)
            yield start, start + len(word), word.lower()


def apart(found: Iterable[tuple], taken: list[Span]) -> Iterator[tuple]:
    """Those of the ordered places that touch none of the taken ones."""
    k = 0
    for place in found:
        while k < len(taken) and taken[k][1] <= place[0]:
            k += 1
        if k == len(taken) or taken[k][0] >= place[1]:
            yield place


def shape_of(token: str) -> str:
    """A coarse picture of a token: how many digits, and which other signs it holds."""
    signs = "".join(c for c in "@.+-() " if c in token)
    return f"{min(sum(map(str.isdigit, token)), 20)}{'a' * any(map(str.isalpha, token))}{signs}"


def graph_of(text: str, spans: list[Span], refused: list[Span]) -> tuple[list[Span], dict[int, int]]:
    """The nodes of a document in order, found spans and free tokens, and its
    skip edges: from a node to the first with the same key, found ones before free ones."""
    taken = sorted([*spans, *refused])
    keys = {(a, b, kind): key_of(text[a:b]) for a, b, kind in spans if kind != EMAIL}
    if emails := [span for span in spans if span[2] == EMAIL]:
        words = list(words_of(text))
        # The name of an address is the word before its sign, also where it has letters that addresses lack.
        signs = {text.rindex("@", a, b): (a, b, kind) for a, b, kind in emails}
        names = {signs[m.end()]: word for m in WORD.finditer(text) if m.end() in signs for _, _, word in words_of(m[0])}
        keys |= {span: names.get(span, "") for span in emails}
        known = set(names.values())
        keys |= {(a, b, OTHER): word for a, b, word in apart(words, taken) if word in known}
    tokens = list(apart((m.span() for m in TOKEN.finditer(text)), taken))
    nameless = set(apart(tokens, sorted(node for node in keys if node[2] == OTHER)))
    for start, end in tokens:
        token = text[start:end]
        trimmed = token.strip(".,;:!?")
        if trimmed.count("(") != trimmed.count(")"):
            trimmed = trimmed.strip("()")
        begin = start + token.find(trimmed)
        if (key := key_of(trimmed)) or (start, end) in nameless:
            keys.setdefault((begin, begin + len(trimmed), OTHER), key)
    nodes = sorted(keys)
    first: dict[str, int] = {}
    for i in sorted(range(len(nodes)), key=lambda i: nodes[i][2] == OTHER):
        if keys[nodes[i]]:
            first.setdefault(keys[nodes[i]], i)
    return nodes, {i: first[keys[node]] for i, node in enumerate(nodes) if first.get(keys[node], i) != i}


class SkipChain:
    """Potentials: of a shape with a label, of neighbouring labels, and of a label that a skip edge repeats."""

    def __init__(self, counts: Counter):
        labels = len(KINDS) + 1
        shapes = {c[1] for c in counts if c[0] == "shape"}
        table = lambda *key: np.array([counts[(*key, b)] for b in range(labels)], float) + 0.1
        self.shapes = {s: (t / t.sum()).clip(LEAST) for s in shapes for t in [table("shape", s)]}
        self.unseen = np.array([LEAST] * len(KINDS) + [1 - LEAST * len(KINDS)])
        free = {c[1]: table("free", c[1]) + PLAIN * (np.arange(labels) == OTHER) for c in counts if c[0] == "free"}
        self.free = {s: (t / t.sum()).clip(LEAST / 10) for s, t in free.items()}
        joint = np.array([table("chain", a) for a in range(labels)])
        share = joint / joint.sum()
        # How much likelier two labels meet than by chance.
        self.chain = (share / np.outer(share.sum(1), share.sum(0))).clip(1 / NEAR, NEAR)
        self.skip = labels * (counts["skip", True] + AGREEING) / (counts["skip", False] + 1)

    def evidence(self, text: str, nodes: list[Span], skips: dict[int, int]) -> np.ndarray:
        """What each node says of its label by itself: a found one all, one that repeats
        it what found ones of its shape are, and any other what free ones are."""
        own = np.empty((len(nodes), len(KINDS) + 1))
        for i, (start, end, kind) in enumerate(nodes):
            if kind != OTHER:
                own[i] = np.arange(len(KINDS) + 1) == kind
            else:
                shapes = self.shapes if repeats_found(nodes, skips, i) else self.free
                own[i] = shapes.get(shape_of(text[start:end]), self.unseen)
        return own

    def labels(self, own: np.ndarray, skips: dict[int, int]) -> np.ndarray:
        """The likeliest label of each node, once the messages along all edges have settled."""
        n, labels = own.shape
        left = np.r_[np.arange(n - 1), np.fromiter(skips.values(), int, len(skips))]
        right = np.r_[np.arange(1, n), np.fromiter(skips, int, len(skips))]
        alike = np.where(np.eye(labels, dtype=bool), self.skip, 1.0)

        def send(belief: np.ndarray, answer: np.ndarray, chain: np.ndarray) -> np.ndarray:
            """Messages from nodes with this belief, without what came from the other end."""
            said = belief - answer
            said = np.exp(said - said.max(1, keepdims=True))
            heard = np.log(np.concatenate([said[:n - 1] @ chain, said[n - 1:] @ alike]))
            return heard - heard.max(1, keepdims=True)

        alone = np.log(own.clip(1e-300))
        there, back = np.zeros((2, len(left), labels))
        for _ in range(MOST_ROUNDS):
            belief = alone.copy()
            np.add.at(belief, right, there)
            np.add.at(belief, left, back)
            new = send(belief[left], back, self.chain), send(belief[right], there, self.chain.T)
            change = max((np.abs(a - b).max(initial=0) for a, b in zip(new, (there, back))))
            # Halfway steps keep loops from swinging.
            there, back = (there + new[0]) / 2, (back + new[1]) / 2
            if change < SETTLED:
                break
        return belief.argmax(1)

    def spans(self, text: str, found: list[Span], refused: list[Span]) -> list[Span]:
        """Found spans and the free tokens that the field labels as personal data."""
        nodes, skips = graph_of(text, found, refused)
        own = self.evidence(text, nodes, skips)
        free = [i for i, node in enumerate(nodes) if node[2] == OTHER]
        # Where no free token repeats a found one or may be tipped by its two neighbours, all stay plain.
        if not (any(repeats_found(nodes, skips, i) for i in free)
                or (own[free, :OTHER].max(initial=0, axis=1) * NEAR ** 4 > own[free, OTHER]).any()):
            return found
        labels = self.labels(own, skips)
        return sorted(found + [(*nodes[i][:2], int(labels[i])) for i in free if labels[i] != OTHER], key=by_start_and_kind)


def repeats_found(nodes: list[Span], skips: dict[int, int], i: int) -> bool:
    return i in skips and nodes[skips[i]][2] != OTHER


def fit(docs: DataFrame, text: str = "text") -> SkipChain:
    """Count shapes and edges in all texts, labelled by the patterns."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in small_batches(batches, "text"):
            for value in batch.column("text").to_pylist():
                found, refused = find_spans(value)
                nodes, skips = graph_of(value, found, refused)
                known = [k != OTHER or not repeats_found(nodes, skips, i) for i, (_, _, k) in enumerate(nodes)]
                # Names repeat as plain words, which say nothing of other words.
                counts.update(("free", shape_of(value[a:b]), OTHER if sure else nodes[skips[i]][2])
                              for i, ((a, b, k), sure) in enumerate(zip(nodes, known))
                              if k == OTHER and (sure or nodes[skips[i]][2] != EMAIL))
                counts.update(("shape", shape_of(value[a:b]), k) for (a, b, k), sure in zip(nodes, known) if sure)
                counts.update(("chain", nodes[i][2], nodes[i + 1][2]) for i in range(len(nodes) - 1) if known[i] and known[i + 1])
                counts.update(("skip", nodes[i][2] == nodes[k][2]) for i, k in skips.items() if nodes[i][2] != OTHER)
        yield pa.RecordBatch.from_arrays([pa.array(map(repr, counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["key", "n"])

    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL")
    # Shapes are coarse, so there are few different keys.
    rows = texts.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return SkipChain(Counter({literal_eval(row.key): row.n for row in rows}))


def find_personal_data(docs: DataFrame, text: str = "text", model: SkipChain | None = None) -> DataFrame:
    """Every input column under ``row``; ``base`` and ``spans`` list the
    patterns' and all findings as ``kind:start:end``, ``masked`` is the text
    with each finding replaced by its kind in brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(model or fit(docs, text))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            base, spans, masked = [], [], []
            for value in batch.column("text").to_pylist():
                found, refused = find_spans(value or "")
                every = shared.value.spans(value or "", found, refused)
                base.append([f"{KINDS[k]}:{a}:{b}" for a, b, k in found])
                spans.append([f"{KINDS[k]}:{a}:{b}" for a, b, k in every])
                masked.append(mask(value, every))
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(base, texts), pa.array(spans, texts), pa.array(masked, pa.string())],
                ["row", "base", "spans", "masked"])

    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return held.mapInArrow(find, with_row(held, "base array<string>, spans array<string>, masked string"))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with the kind's name for each span; overlapping spans share one."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(documents(spark, root).select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base, s -> s like '{kind}:%')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with all personal data in ``text`` masked, ``n_chars`` to match."""
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return find_personal_data(docs).select(
        *(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))
