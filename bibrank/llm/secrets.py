"""Secret scans: fixed patterns, plus a linear-chain conditional random field for what they miss.

Three patterns give the base spans.  The field tags every word of every text.  A word is cut into
runs of letters and digits and the signs between them, and each of these tokens is tagged as the
begin (B) of a secret, inside (I) or outside (O) by its shape, its neighbours, the words around
and features of the whole file.  No secret spans white space, so word by word is exact.

Most words can't be part of a secret whatever they are worth together with their neighbours.  How
much the words around would have to add is worked out once for each different word, so that the
full search for the likeliest tags is left for words whose neighbours do add that much.

The weights are learned here from a bounded sample of texts.  In these, the patterns' matches are
secrets, and made-up ones of many shapes are put between the words, behind words that announce a
secret, behind others, or on their own.
"""

from __future__ import annotations

import json
import math
import random
import re
import string
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.text import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
KINDS = ("assign", "access", "hex", "tagged")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SAMPLE_TEXTS = 4_000
SAMPLE_WORDS = 3_000
KNOWN_WORDS = 50_000
LONGEST_EXAMPLE = 40
PLAIN_WORDS, MADE_UP = 40, 4
# How much rarer secrets are in texts than in the examples.
RARITY = 6
SHORTEST_TAGGED = 6
REMEMBERED_WORDS = 500_000
OUTSIDE, BEGIN, INSIDE = range(3)
# Words that announce a secret.
LEADS = (
    "pwd", "pass", "passphrase", "passcode", "credential", "credentials", "login", "auth", "authorization", "bearer",
    "key", "pin", "signature", "private", "certificate", "webhook",
)
_NOTHING = (0.0, 0.0, 0.0)
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[^\W_]+|[\W_]")
_DIGIT = re.compile(r"[0-9]")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]{5}")


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, end, kind, start of the value)`` of the patterns' matches, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0, m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1, m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    hit = LONG_HEX.search(text)
    while hit:
        end = HEX.match(text, hit.start()).end()
        found.append((hit.start(), end, 2, hit.start()))
        hit = LONG_HEX.search(text, end)
    return sorted(found, key=lambda span: (span[0], span[2]))


def _shape(token: str, known: frozenset[str]) -> str:
    """Which kinds of letters and digits a token has, about how many, and whether it is a known word."""
    if not token[0].isalnum():
        return token
    if token.isdigit():
        kind = "0"
    elif token.isalpha():
        kind = "a" if token.islower() else "Aa" if token.istitle() else "A" if token.isupper() else "aA"
    else:
        kind = "0h" if _HEX.fullmatch(token) else "0a" if token.islower() else "0A" if token.isupper() else "0aA"
    small = token.lower()
    told = "known" if small in known else "hard" if _CONSONANTS.search(small) else "new"
    return f"{kind}{min(len(token).bit_length(), 6)}{told}"


def _plain(word: str) -> str:
    return (word if word.isalnum() else re.sub(r"\W", "", word)).lower()[:12]


def token_features(word: str, known: frozenset[str]) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Each token's place in a word, and what the field sees of it there."""
    places = [m.span() for m in _TOKEN.finditer(word)]
    shapes = ["<", *(_shape(word[a:b], known) for a, b in places), ">"]
    features = []
    for i in range(1, len(places) + 1):
        seen = [f"is={shapes[i]}", f"left={shapes[i - 1]}", f"right={shapes[i + 1]}", f"joined={shapes[i - 1]} {shapes[i]}"]
        start = places[i - 1][0]
        if "=" in word[:start] or ":" in word[:start]:
            seen.append(f"named={_plain(re.split('[=:]', word[:start])[0])}")
        features.append(seen)
    return places, features


def context_features(words: list[str], at: int) -> list[str]:
    """What the field sees of the words around one, the same for all of its tokens."""
    near = (("before", at - 1), ("earlier", at - 2), ("after", at + 1))
    seen = [f"{name}={_plain(words[i])}" for name, i in near if 0 <= i < len(words)]
    return seen + [f"sign={words[at - 1][-1]}"] if at and words[at - 1][-1] in "=:" else seen


def _file_features(text: str) -> list[str]:
    return [f"size={len(text).bit_length() // 3}", f"equals={'=' in text}", f"braces={'{' in text}"]


def made_up_secret(rng: random.Random, words: list[str]) -> tuple[str, bool]:
    """A made-up secret of some shape, and whether it gives itself away without a word that announces it."""

    def drawn(signs: str, least: int, most: int) -> str:
        return "".join(rng.choices(signs, k=rng.randrange(least, most)))

    letters, mixed = string.ascii_letters, string.ascii_letters + string.digits
    shape = rng.randrange(9)
    if shape == 0:
        return drawn("0123456789abcdef", 16, 41), True
    if shape == 1:
        return drawn(mixed, 16, 45), True
    if shape == 2:
        return drawn(letters, 14, 33), True
    if shape == 3:
        return drawn(string.ascii_lowercase, 2, 5) + rng.choice("_-") + drawn(mixed, 16, 41), True
    if shape == 4:
        return "-".join(drawn("0123456789abcdef", n, n + 1) for n in (8, 4, 4, 4, 12)), True
    if shape == 5:
        return drawn(mixed + "+/", 20, 45) + rng.choice(("", "=", "==")), True
    if shape == 6:
        return drawn(string.ascii_lowercase, 10, 25), False
    if shape == 7:
        return drawn(mixed + "!#$%&*@_-", 8, 17), False
    joined = [re.sub(r"\W", "", rng.choice(words)) or "x" for _ in range(rng.randrange(2, 4))]
    return rng.choice(("", "-", "_")).join(joined) + drawn(string.digits, 1, 5) + rng.choice(joined), False


def _made_up_phrase(rng: random.Random, words: list[str]) -> tuple[str, tuple[int, int]]:
    """Words with a made-up secret among them, and its place; an empty place for a phrase without one."""
    lead = rng.choice((*LEADS, *LEADS, "password", "secret", "token"))
    lead = rng.choice((lead, lead.capitalize(), lead.upper(), f"{rng.choice(words)}_{lead}"))
    if rng.random() < 0.2:
        one, two, day = rng.choice(words), rng.choice(words), f"{rng.randrange(1990, 2040)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
        harmless = (f"{lead} {one}", f"{lead} {one}", f"https://www.{one}.example/{two}/{one}.html?page={len(two)}", f"{one}@{two}.example", day)
        return rng.choice(harmless), (0, 0)
    secret, telling = made_up_secret(rng, words)
    before = rng.choice((f"{lead}: ", f"{lead} = ", f"{lead}=", f'{lead}="', f"{lead} ", f"{lead}:", f"{lead} is "))
    if telling and rng.random() < 0.5:
        before = rng.choice(("", "", rng.choice(words) + " ", "(", '"'))
    after = {'"': '"', "(": ")"}.get(before[-1:], "") + rng.choice(("", "", ".", ","))
    return before + secret + after, (len(before), len(before) + len(secret))


def _examples(text: str, known: frozenset[str]) -> Iterator[str]:
    """Tagged words: some of the text's own, all that hold a pattern's match, and made-up secrets between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    if not places:
        return
    rng, file = random.Random(xxhash.xxh64_intdigest(text.encode())), _file_features(text)
    values = [(value, end) for _, end, _, value in base_spans(text)]
    words = [text[a:b] for a, b in places]

    def tagged(words: list[str], at: int, start: int, values: list[tuple[int, int]]) -> Iterator[str]:
        tokens, features = token_features(words[at], known)
        if len(tokens) <= LONGEST_EXAMPLE:
            around = context_features(words, at) + file
            inside = [next((v for v in values if v[0] <= start + a and start + b <= v[1]), None) for a, b in tokens]
            tags = [OUTSIDE if v is None else INSIDE if i and inside[i - 1] == v else BEGIN for i, v in enumerate(inside)]
            yield json.dumps([[seen + around for seen in features], tags])

    # Numbers, dates and addresses look most like secrets.
    with_digits = [i for i, word in enumerate(words) if _DIGIT.search(word)]
    chosen = {i for among in (range(len(words)), with_digits) for i in rng.sample(among, min(PLAIN_WORDS, len(among)))}
    for start, end in values[:PLAIN_WORDS]:
        chosen |= {i for i, (a, b) in enumerate(places) if a < end and start < b}
    for at in sorted(chosen):
        yield from tagged(words, at, places[at][0], values)
    for _ in range(MADE_UP):
        phrase, secret = _made_up_phrase(rng, words)
        between = rng.randrange(len(words) + 1)
        before, after = words[max(0, between - 2) : between], words[between : between + 1]
        own = [m.span() for m in _WORD.finditer(phrase)]
        line = before + [phrase[a:b] for a, b in own] + after
        for k, (a, _) in enumerate(own):
            yield from tagged(line, len(before) + k, a, [secret])


@dataclass
class Field:
    """Weights of a conditional random field, per feature and tag and from tag to tag, and the words it knows."""

    weights: dict[str, tuple[float, float, float]]
    moves: list[list[float]]
    known: frozenset[str] = frozenset()

    def worth(self, features: list[str]) -> list[float]:
        """What features add to each tag."""
        found = [weights for f in features if (weights := self.weights.get(f))]
        return [sum(column) for column in zip(*found)] if found else [0.0, 0.0, 0.0]


def likeliest_tags(worth: list[list[float]], moves: list[list[float]]) -> list[int]:
    """The best tags of a chain (Viterbi), given each token's worth per tag."""
    score, came = [worth[0][0], worth[0][1], -math.inf], []
    for own in worth[1:]:
        back = [max(range(3), key=lambda tag: score[tag] + moves[tag][to]) for to in range(3)]
        score = [score[back[to]] + moves[back[to]][to] + own[to] for to in range(3)]
        came.append(back)
    tags = [max(range(3), key=score.__getitem__)]
    for back in reversed(came):
        tags.append(back[tags[-1]])
    return tags[::-1]


def _gain(worth: list[list[float]], moves: list[list[float]], more: float) -> float:
    """How far the best tags with a secret beat those without, if ``more`` is added to every tagged token."""
    none = worth[0][0]
    some = [-math.inf, worth[0][1] + more, -math.inf]
    for own in worth[1:]:
        reach = [max(some[tag] + moves[tag][to] for tag in range(3)) + own[to] + (more if to else 0.0) for to in range(3)]
        reach[BEGIN] = max(reach[BEGIN], none + moves[OUTSIDE][BEGIN] + own[BEGIN] + more)
        none += moves[OUTSIDE][OUTSIDE] + own[OUTSIDE]
        some = reach
    return max(some) - none


class _Words(dict):
    """Numbers each different word, and keeps what it needs and what it gives its neighbours.

    Four values each: what a tagged token of it lacks, and what the word adds at most to one of the
    next word, the word after that, and the one before.  Words of equal shape lack the same.
    """

    STEPS = (-12.0, -6.0, -3.0, -1.5, 0.0, 1.5, 3.0, 4.5, 6.0, 9.0, 12.0, 18.0, 27.0)

    def __init__(self, field: Field):
        self.field, self.values, self.lacks, self.gives = field, array("d"), {}, {}
        for k, place in enumerate(("before=", "earlier=", "after=")):
            for name, worth in field.weights.items():
                if name.startswith(place):
                    self.gives.setdefault(name.removeprefix(place), [0.0, 0.0, 0.0])[k] = self.most(worth)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        plain = word.rstrip(".,;!?")
        if plain.isalnum():
            alike = _shape(plain, self.field.known), word[len(plain) :]
        else:
            alike = tuple(f for seen in token_features(word, self.field.known)[1] for f in (seen[0], *seen[4:]))
        if alike not in self.lacks:
            self.lacks[alike] = self.least_needed([self.field.worth(seen) for seen in token_features(word, self.field.known)[1]])
        before, earlier, after = self.gives.get(_plain(plain), _NOTHING)
        if word[-1] in "=:":
            before += self.most(self.field.worth([f"sign={word[-1]}"]))
        self.values.extend((self.lacks[alike], before, earlier, after))
        return number

    def of(self, words: list[str]) -> np.ndarray:
        """A row of the four values for each word."""
        numbers = [self[word] for word in words]
        return np.frombuffer(self.values).reshape(-1, 4)[numbers]

    def forget(self) -> None:
        self.clear()
        self.lacks.clear()
        del self.values[:]

    def least_needed(self, worth: list[list[float]]) -> float:
        """What has to be added to every tagged token before a secret can win, rounded down to a step."""
        low, high = -1, len(self.STEPS)
        while high - low > 1:
            step = (low + high) // 2
            low, high = (low, step) if _gain(worth, self.field.moves, self.STEPS[step]) > 0 else (step, high)
        return self.STEPS[low] if low >= 0 else -math.inf

    @staticmethod
    def most(worth: list[float]) -> float:
        return max(worth[BEGIN], worth[INSIDE]) - worth[OUTSIDE]


def train(
    examples: list[tuple[list[list[str]], list[int], int]], known: frozenset[str] = frozenset(),
    steps: int = 150, rate: float = 0.5, decay: float = 1e-4,
) -> Field:
    """The field that makes the tags of weighted ``(features, tags, times)`` examples likeliest.

    Gradient ascent on the penalised log likelihood; the forward and backward passes take
    all examples of one length at once.
    """
    seen = Counter(f for features, _, _ in examples for token in features for f in token)
    row_of = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 1), 1)}
    weights, moves = np.zeros((len(row_of) + 1, 3)), np.zeros((3, 3))
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -np.inf
    by_length: dict[int, list] = {}
    for example in examples:
        by_length.setdefault(len(example[1]), []).append(example)
    groups = []
    for same in by_length.values():
        widest = max(len(token) for features, _, _ in same for token in features)
        rows = np.array([[[row_of.get(f, 0) for f in t] + [0] * (widest - len(t)) for t in features] for features, _, _ in same])
        groups.append((rows, np.eye(3)[np.array([tags for _, tags, _ in same])], np.array([times for *_, times in same], float)))
    total = sum(times.sum() for *_, times in groups) or 1.0
    speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        slope, move_slope = -decay * weights, -decay * moves
        for rows, truth, times in groups:
            emit = weights[rows].sum(2)
            emit[:, 0, INSIDE] = -np.inf
            step = moves + barred
            ahead, after = [emit[:, 0]], [np.zeros_like(emit[:, 0])]
            for t in range(1, emit.shape[1]):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + step, axis=1) + emit[:, t])
                after.append(np.logaddexp.reduce(step + (emit[:, -t] + after[-1])[:, None, :], axis=2))
            after.reverse()
            norm = np.logaddexp.reduce(ahead[-1], axis=1)
            share = (times / total)[:, None]
            gap = (truth - np.exp(np.stack(ahead, 1) + np.stack(after, 1) - norm[:, None, None])) * share[:, None]
            for tag in range(3):
                slope[:, tag] += np.bincount(rows.ravel(), np.repeat(gap[:, :, tag].ravel(), rows.shape[2]), len(weights))
            for t in range(1, emit.shape[1]):
                pair = ahead[t - 1][:, :, None] + step + (emit[:, t] + after[t])[:, None, :] - norm[:, None, None]
                both = truth[:, t - 1, :, None] * truth[:, t, None, :]
                move_slope += ((both - np.exp(pair)) * share[:, :, None]).sum(0)
        slope[0] = 0
        for value, grown, fast in ((weights, slope, speed[0]), (moves, move_slope, speed[1])):
            fast += grown**2
            value += rate * grown / np.sqrt(fast)
    return Field({f: tuple(weights[row].tolist()) for f, row in row_of.items()}, (moves + barred).tolist(), known)


def fit(docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> Field:
    """A field learned from about ``sample_texts`` texts, drawn by a hash of the text.

    It knows their ``KNOWN_WORDS`` most frequent words.  At most ``SAMPLE_WORDS`` distinct tagged
    words with a secret and as many without are used, drawn by a hash and weighted to stand for all
    of their sort, so that common words never crowd out secrets.  Without any text, the field tags
    everything as outside.
    """
    texts = docs.where(F.col(text_col).isNotNull())
    share = min(1.0, sample_texts / max(1, texts.count()))
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))
    sample = texts.where(drawn).select(F.col(text_col).alias("text"))
    word = F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word")
    counted = sample.select(word).where("word rlike '^[a-z]{2,20}$'").groupBy("word").count().where("count > 2")
    known = frozenset(r["word"] for r in counted.orderBy(F.col("count").desc(), "word").limit(KNOWN_WORDS).collect())

    @F.arrow_udf("array<string>")
    def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([list(_examples(text.as_py(), known)) for text in batch], pa.list_(pa.string()))

    counted = sample.select(F.explode(examples("text")).alias("example")).groupBy("example").agg(F.count("*").alias("times"))
    counted = counted.withColumn("secret", F.get_json_object("example", "$[1]").contains(str(BEGIN))).persist()
    try:
        totals = {row["secret"]: row["times"] for row in counted.groupBy("secret").agg(F.sum("times").alias("times")).collect()}
        found = []
        for secret, total in totals.items():
            rows = counted.where(F.col("secret") == secret).orderBy(F.xxhash64("example"), "example").limit(SAMPLE_WORDS).collect()
            weight = total / sum(row["times"] for row in rows) * (1 if secret else RARITY)
            found += [(*json.loads(row["example"]), row["times"] * weight) for row in rows]
    finally:
        counted.unpersist()
    if True not in totals:
        return Field({}, [])
    return train(found, known)


def scan(text: str, words: _Words) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all secrets: the base spans, and what the field tags outside of them."""
    base = base_spans(text)
    found = [(start, end, kind) for start, end, kind, _ in base]
    split = text.split()
    if split and words.field.weights:
        if len(words) > REMEMBERED_WORDS:
            words.forget()
        table = words.of(split)
        file = words.field.worth(_file_features(text))
        # The sum of the most that each neighbour adds is never less than what they add to one tag.
        more = np.full(len(split), words.most(file) + 1e-9)
        more[1:] += table[:-1, 1]
        more[2:] += table[:-2, 2]
        more[:-1] += table[1:, 3]
        open_ = np.flatnonzero(more >= table[:, 0])
        places = [m.start() for m in _WORD.finditer(text)] if len(open_) else []
        for at in open_.tolist():
            tokens, features = token_features(split[at], words.field.known)
            around = words.field.worth(context_features(split, at))
            shared = [a + b for a, b in zip(around, file)]
            worth = [[a + b for a, b in zip(words.field.worth(seen), shared)] for seen in features]
            spans: list[list[int]] = []
            for (a, b), tag in zip(tokens, likeliest_tags(worth, words.field.moves)):
                if tag == BEGIN:
                    spans.append([places[at] + a, places[at] + b])
                elif tag == INSIDE:
                    spans[-1][1] = places[at] + b
            found += [(a, b, 3) for span in spans for a, b in _outside(*span, base) if b - a >= SHORTEST_TAGGED]
    return sorted(found, key=lambda span: (span[0], span[2]))


def _outside(start: int, end: int, base: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that no base span covers."""
    for a, b, *_ in base:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(field: Field, docs: DataFrame, text: str | Column) -> Column:
    """All secrets of each whole text as ``(kind, start, end)`` in code points, by start; none for null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            found = (scan(text.as_py() or "", words) for text in batch)
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in found], kind)

    return spans(text)


def masked(text: str | Column, spans: str | Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""

    @F.arrow_udf("string")
    def cover(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in slices(batches):
            yield pa.array([_cover(t.as_py(), s.as_py() or [], mask) for t, s in zip(texts, found)], pa.string())

    return cover(text, spans)


def _cover(text: str | None, spans: list[dict], mask: str) -> str | None:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], mask]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]]) if parts else text
