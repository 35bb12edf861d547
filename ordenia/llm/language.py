"""Score texts with a hierarchical Pitman-Yor language model of words and pairs of words.

Texts are read in blocks, and words are dealt to parts by their hash. A part
counts and seats all pairs that end in its words. Blocks and parts send each
other sorted arrays in place of a row for each token, which takes a small share
of the disk. Every array has one block's or one part's size, whatever the corpus.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.llm.common import ascii_lower, read_rows, stored, words

#: Gibbs sweeps that are left out, and those whose seatings are averaged.
BURN_IN, SAMPLES = 10, 20
#: Shorter runs before that one, after each of which tasks exchange the table counts of contexts.
EXCHANGES = 2
#: Tokens of a block of texts, about; there are as many parts as such blocks.
BLOCK_TOKENS = 1_500_000
#: Seed of the first run.
SEED = 3
#: Discount of all restaurants; ``seat`` holds for this value only.
DISCOUNT = 0.5
#: Strength of the restaurants of single contexts, and of the one that they share, for each word.
CONTEXT_STRENGTH, STRENGTH_PER_WORD = 10.0, 0.3


def tokens(text: Column) -> Column:
    """Hashes of the lower-cased words of a text and of the end token, which no word equals."""
    return F.transform(F.concat(words(ascii_lower(text)), F.array(F.lit(" "))), lambda w: F.xxhash64(w))


def seat(customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables that each dish's customers take in a Chinese restaurant with discount 1/2.

    ``weight`` is that of a new table with the dish, given the tables of all
    others. Then c customers take t tables with a chance proportional to
    weight ** t times a generalised Stirling number. For discount 1/2 that number
    is (2c - t - 1)! / ((t - 1)! (c - t)! 4 ** (c - t)), so the chance of t + 1
    tables is that of t times 4 weight (c - t) / (t (2c - t - 1)). The chances
    have one peak; they are summed over 8 standard deviations and 16 tables on
    each side of it, so the work hardly depends on the number of customers.
    """
    tables = np.minimum(customers, 1).astype(float)
    two = np.flatnonzero(customers == 2)  # most rows of a corpus
    tables[two] += rng.random(len(two)) * (1 + 2 * weight[two]) > 1
    more = np.flatnonzero(customers > 2)
    counts, low, width = customers[more].astype(float), np.ones(len(more)), np.where(customers[more] > 4, 3, 2)
    many = np.flatnonzero(counts > 8)
    c, w = counts[many], weight[more[many]]
    b = 2 * c - 1 + 4 * w
    peak = 8 * w * c / (b + np.sqrt(np.maximum(b * b - 16 * w * c, 0)))
    reach = np.ceil(8 * np.sqrt(peak) + 16)
    low[many] = np.maximum(np.floor(peak - reach), 1)
    width[many] = np.ceil(np.log2(np.maximum(np.minimum(c, peak + reach) - low[many] + 1, 1)))
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        for some in np.array_split(rows, -(-len(rows) * 2**bits // 1_000_000)):
            c, w, t = counts[some], weight[more[some]], low[some] + np.arange(2**bits)[:, None]
            steps = np.maximum(4 * w * (c - t[:-1]), 0) / (t[:-1] * np.maximum(2 * c - t[:-1] - 1, 1))
            if bits > 3:
                with np.errstate(divide="ignore"):
                    logs = np.cumsum(np.log(steps), axis=0)
                steps = np.exp(np.vstack([np.zeros(len(some)), logs]) - np.maximum(logs.max(axis=0), 0))
            else:  # up to 8 tables: products stay in range
                steps = np.cumprod(np.vstack([np.ones(len(some)), steps]), axis=0)
            sums = np.cumsum(steps, axis=0)
            tables[more[some]] = low[some] + (sums < rng.random(len(some)) * sums[-1]).sum(axis=0)
    return tables


def packed(values: np.ndarray, rising: bool = False) -> tuple:
    """A numeric array in few bytes: differences if it is ``rising``, bytes of equal weight side by side, compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0)) if rising else values
    planes = np.ascontiguousarray(np.ascontiguousarray(steps).view("u1").reshape(len(steps), steps.itemsize).T)
    return values.dtype.str, rising, len(values), pa.compress(planes, codec="zstd", asbytes=True) if len(values) else b""


def unpacked(array: tuple) -> np.ndarray:
    """The array that ``packed`` was given."""
    kind, rising, n, data = array
    if not n:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), "u1").reshape(size, n)
    steps = np.ascontiguousarray(planes.T).view(kind)[:, 0]
    return np.cumsum(steps, dtype=kind) if rising else steps


def shares(keys: np.ndarray, parts: int) -> list[np.ndarray]:
    """Where the keys of each part are, in ascending order; a key belongs to the part that is its remainder."""
    order = np.argsort(keys)
    part = (keys[order] % keys.dtype.type(parts)).astype(np.min_scalar_type(parts))
    return np.split(order[np.argsort(part, kind="stable")], np.cumsum(np.bincount(part, minlength=parts))[:-1])


def gathered(keys: np.ndarray, parts: int, answers: Iterable[tuple[int, tuple]], kind: str) -> np.ndarray:
    """Values for ``keys``, put together from what each part answered for its share."""
    found, places = np.zeros(len(keys), kind), shares(keys, parts)
    for part, values in answers:
        found[places[part]] = unpacked(values)
    return found


def merged(messages: list[tuple]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Different keys of all messages (sender, keys, counts), the sums of their counts, and where each message's keys are."""
    lists = [unpacked(m[1]) for m in messages]
    keys, place = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.bincount(place, np.concatenate([unpacked(m[2]) for m in messages]), len(keys))
    return keys, counts, np.split(place, np.cumsum([len(x) for x in lists])[:-1])


def together(parts: int, *boxes: RDD) -> RDD:
    """For each key a list of what each box holds for it, by sender. Boxes are dealt to ``parts`` already, so nothing moves."""
    tagged, n = [box.mapValues(lambda message, i=i: (i, message)) for i, box in enumerate(boxes)], len(boxes)

    def sort(messages: Iterable[tuple]) -> list[list]:
        lists: list[list] = [[] for _ in range(n)]
        for i, message in messages:
            lists[i].append(message)
        return [sorted(x, key=lambda m: m[0]) for x in lists]

    return reduce(RDD.union, tagged).groupByKey(parts).mapValues(sort)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, learn, tokens) in blocks of about BLOCK_TOKENS tokens, each a row with the number of its tokens."""
    task, held, size, made = TaskContext.get().partitionId(), [], 0, 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        lists = rows["tokens"].combine_chunks()
        lengths, learn = np.diff(lists.offsets.to_numpy()), rows["learn"].to_numpy()
        different, stream = np.unique(lists.flatten().to_numpy().view("u8"), return_inverse=True)
        # common words first: their places are small numbers, which take less room
        order = np.argsort(-np.bincount(stream), kind="stable")
        place = np.empty(len(order), "u4")
        place[order] = np.arange(len(order))
        data = rows["doc_id"].to_pylist(), learn, packed(lengths), packed(different[order]), packed(place[stream])
        return pa.record_batch([[task], [made], [len(stream)], [pickle.dumps(data)]], ["task", "made", "n", "data"])

    for batch in batches:
        some = max(1, batch.num_rows * BLOCK_TOKENS // max(len(batch["tokens"].flatten()), 1) // 4)
        for start in range(0, batch.num_rows, some):
            held.append(batch.slice(start, some))
            size += len(held[-1]["tokens"].flatten())
            if size >= BLOCK_TOKENS:
                yield block()
                held, size, made = [], 0, made + 1
    if held:
        yield block()


class Block:
    """The texts of a block: ``stream`` has the places of their tokens in ``words``."""

    def __init__(self, data: bytes):
        self.doc_ids, self.learn, lengths, different, stream = pickle.loads(data)
        self.lengths, self.words, self.stream = unpacked(lengths), unpacked(different), unpacked(stream)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learned = np.repeat(self.learn, self.lengths)
        # a text begins after an end, and ends with one
        self.context = np.roll(self.stream, 1)
        self.context[self.starts] = self.stream[self.starts + self.lengths - 1]

    def pairs(self, numbers: np.ndarray, parts: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the different pairs, and where each token's pair is among them; ``numbers`` are those of the words.

        A key is a number for a word and its context, with the remainder of the word's number.
        """
        word, context = numbers[self.stream], numbers[self.context]
        return np.unique((word // parts * (most * parts) + context) * parts + word % parts, return_inverse=True)


def counted(messages: list[tuple], parts: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Pairs of a part: ranks of the words, numbers of the contexts, counts, and where each message's pairs are."""
    keys, n, places = merged(messages)
    word, context = np.divmod(keys // parts, most * parts)
    return word, context, n, places


class Part:
    """What seats the pairs of a part that are seen twice or more."""

    def __init__(self, word: np.ndarray, context: np.ndarray, n: np.ndarray):
        #: For each word, its pairs seen once.
        self.once = np.bincount(word[n == 1], minlength=word.max(initial=-1) + 1)
        self.word, self.n = word[n > 1], n[n > 1].astype("i8")
        #: Different contexts, and where each pair's is among them.
        self.contexts, self.own = np.unique(context[n > 1], return_inverse=True)

    def __getstate__(self) -> tuple:
        return packed(self.once), packed(self.word, True), packed(self.n), packed(self.contexts, True), packed(self.own)

    def __setstate__(self, state: tuple) -> None:
        self.once, self.word, self.n, self.contexts, self.own = map(unpacked, state)

    def seat(self, followers: np.ndarray, more: np.ndarray, guests: float, tables: float, n_words: int, burn_in: int, samples: int, rng: np.random.Generator):
        """Gibbs sampling of all tables that serve the words: average tables of each pair; customers and tables of each word.

        ``followers`` and ``more`` are the tables of each of ``contexts``: one for
        each different word, and those beyond. ``guests`` and ``tables`` are those
        of the whole shared restaurant.
        """
        strength = STRENGTH_PER_WORD * (n_words + 1)
        base, new, everyone = 1 / (n_words + 1), strength + DISCOUNT * tables, strength + guests
        own = (CONTEXT_STRENGTH + DISCOUNT * (followers + more))[self.own]
        word, pairs, size = self.word, self.n, len(self.once)
        seats = np.ones(len(pairs))
        total, served, shared = np.zeros(len(pairs)), np.zeros(size), np.zeros(size)
        for sweep in range(burn_in + samples):
            customers = self.once + np.bincount(word, seats, size).astype("i8")
            word_tables = seat(customers, np.full(size, new * base), rng)
            chance = (customers - DISCOUNT * word_tables + new * base) / everyone
            seats = seat(pairs, own * chance[word], rng)
            if sweep >= burn_in:
                total, served, shared = total + seats, served + customers, shared + word_tables
        return total / samples, served / samples, shared / samples


def totals(messages: list[tuple], size: int = 0) -> np.ndarray:
    """Sums by rank of what the parts sent: (sender, ranks, values, ...)."""
    ranks, values = (np.concatenate([unpacked(m[i]) for m in messages]) for i in (1, 2))
    return np.bincount(ranks, values, size)


def tell(part: int, numbers: np.ndarray, values: np.ndarray, parts: int, *more: float) -> Iterator[tuple]:
    """Messages to the parts of the words with these numbers: sender, ranks, values, and ``more`` to each."""
    for to, own in enumerate(shares(numbers, parts)):
        yield to, (part, packed(numbers[own] // parts, True), packed(values[own].astype("f4")), *more)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of each row of ``docs`` (doc_id, text) under a model of the rows where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (word counts plus one) and score (the
    Pitman-Yor model); the perplexity is 10 ** (-score / n_tokens). Null and empty texts are an end token only. Counts
    cover all training rows, repeated ones each, and every pair of words in them.
    If no row is to learn from, every word is unknown and has probability 1.

    Each context word has a restaurant; its tables are customers of the
    restaurant that all contexts share, whose dishes are drawn evenly from the
    words and one for all unknown words. A context's restaurant is spread over
    parts, which learn its number of tables from each other between runs.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")), *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score"))])
    rows = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), tokens(F.col("text")).alias("tokens"))
    read = stored(rows.mapInArrow(_blocks, "task long, made long, n long, data binary"), "language-blocks")
    size, tasks, made = read.agg(*(F.coalesce(F.max(c) + 1 if c != "n" else F.sum(c), F.lit(1)) for c in ("n", "task", "made"))).first()
    parts, n_blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_TOKENS)), tasks * made
    blocks = read.rdd.map(lambda r: (r.made * tasks + r.task, (r.n, bytes(r.data)))).partitionBy(n_blocks)

    def send_words(item: tuple) -> Iterator[tuple]:
        block = Block(item[1][1])
        counts = np.bincount(block.stream[block.learned], minlength=len(block.words))
        for part, own in enumerate(shares(block.words, parts)):
            yield part, (item[0], packed(block.words[own], True), packed(counts[own]))

    words_in = blocks.flatMap(send_words).partitionBy(parts)

    def size_words(item: tuple) -> tuple[int, int, int]:
        keys, n, _ = merged(item[1][0])
        return len(keys), int(n.sum()), int((n > 0).sum())

    sizes = together(parts, words_in).map(size_words).collect()
    most, n_tokens, n_words = max((s[0] for s in sizes), default=0), sum(s[1] for s in sizes), sum(s[2] for s in sizes)

    def number_words(item: tuple) -> Iterator[tuple]:
        part, (messages,) = item
        for message, ranks in zip(messages, merged(messages)[2], strict=True):
            yield message[0], (part, packed(ranks * parts + part, True))

    numbers_in = together(parts, words_in).flatMap(number_words).partitionBy(n_blocks)

    def send_pairs(item: tuple) -> Iterator[tuple]:
        name, (((_, data),), answers) = item
        block = Block(data)
        keys, place = block.pairs(gathered(block.words, parts, answers, "i8"), parts, most)
        counts = np.bincount(place[block.learned], minlength=len(keys))
        for part, own in enumerate(shares(keys, parts)):
            yield part, (name, packed(keys[own], True), packed(counts[own]))

    pairs_in = together(n_blocks, blocks, numbers_in).flatMap(send_pairs).partitionBy(parts)

    def open_part(item: tuple) -> tuple:
        word, context, n, _ = counted(item[1][0], parts, most)
        followers = np.unique(context[n > 0], return_counts=True)
        return item[0], (item[0], Part(word, context, n), list(tell(item[0], *followers, parts, float((n > 0).sum()))))

    opened = together(parts, pairs_in).map(open_part, preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
    followers_in = opened.flatMap(lambda item: item[1][2]).partitionBy(parts)

    def ask_followers(item: tuple) -> Iterator[tuple]:
        contexts = item[1][1].contexts
        yield from tell(item[0], contexts, np.zeros(len(contexts)), parts, 0.0, 0.0)

    def answer(item: tuple) -> Iterator[tuple]:
        part, (followers, asked) = item
        have, more = totals(followers, most), totals(asked, most)
        guests, tables = (sum(m[i] for m in asked) for i in (3, 4))
        first = sum(m[3] for m in followers), float(n_words)
        for m in asked:
            ranks = unpacked(m[1])
            yield m[0], (part, packed(have[ranks].astype("f4")), packed(more[ranks].astype("f4")), *((guests, tables) if guests else first))

    def seated(run: int):
        last = run == EXCHANGES
        burn_in, samples = (BURN_IN, SAMPLES) if last else (BURN_IN // 2, BURN_IN // 2)

        def step(item: tuple) -> tuple:
            number, (((_, part, _),), answers) = item
            rng = np.random.default_rng([SEED + run, number])
            followers, more = (gathered(part.contexts, parts, [(a[0], a[i]) for a in answers], "f8") for i in (1, 2))
            average, served, shared = part.seat(followers, more, *answers[0][3:], n_words, burn_in, samples, rng)
            beyond = np.bincount(part.own, average - 1, len(part.contexts))
            sent = list(tell(number, part.contexts, beyond, parts, float(served.sum()), float(shared.sum())))
            return number, (number, sent, *(packed(x.astype("f4")) for x in (average, served, shared) if last))

        return step

    asked = opened.flatMap(ask_followers).partitionBy(parts)
    for run in range(EXCHANGES + 1):
        answers_in = together(parts, followers_in, asked).flatMap(answer).partitionBy(parts)
        seats = together(parts, opened, answers_in).map(seated(run), preservesPartitioning=True)
        if run == EXCHANGES:
            seats = seats.persist(StorageLevel.DISK_ONLY)
        asked = seats.flatMap(lambda item: item[1][1]).partitionBy(parts)

    def send_model(item: tuple) -> Iterator[tuple]:
        number, (by_word, by_pair, followers, beyond, ((_, _, *averages),)) = item
        _, n, places = merged(by_word)
        _, _, pairs, pair_places = counted(by_pair, parts, most)
        average, served, shared = (unpacked(x).astype("f8") for x in averages)
        guests, tables = (sum(m[i] for m in beyond) for i in (3, 4))
        # averages keep the chances of all words after a context at a sum of 1
        strength = STRENGTH_PER_WORD * (n_words + 1)
        unseen = (strength + DISCOUNT * tables) / (n_words + 1) / (strength + guests)
        chance = (served - DISCOUNT * shared) / (strength + guests) + unseen
        at = (totals(followers, most) + totals(beyond, most))[: len(n)]
        back_off = np.where(n > 0, (CONTEXT_STRENGTH + DISCOUNT * at) / (CONTEXT_STRENGTH + n), 1.0)
        own = pairs * (1 - DISCOUNT)
        own[pairs > 1] = pairs[pairs > 1] - DISCOUNT * average
        for message, place, pair in zip(by_word, places, pair_places, strict=True):
            yield message[0], (number, packed(n[place].astype("i8")), packed(chance[place].astype("f4")), packed(back_off[place].astype("f4")), packed(own[pair].astype("f4")))

    model_in = together(parts, words_in, pairs_in, followers_in, asked, seats).flatMap(send_model).partitionBy(n_blocks)

    def score(item: tuple) -> Iterator[tuple]:
        _, (((_, data),), numbers, model) = item
        block = Block(data)
        keys, place = block.pairs(gathered(block.words, parts, numbers, "i8"), parts, most)
        n, chance, back_off = (gathered(block.words, parts, [(m[0], m[i]) for m in model], kind) for i, kind in ((1, "i8"), (2, "f8"), (3, "f8")))
        own = gathered(keys, parts, [(m[0], m[4]) for m in model], "f8")[place] / (CONTEXT_STRENGTH + n)[block.context]
        found = np.log10(own + back_off[block.context] * chance[block.stream])
        base = np.log10((n + 1) / (n_tokens + n_words + 1))[block.stream]
        known = (n > 0).astype("i8")[block.stream]
        sums = [np.add.reduceat(x, block.starts).tolist() for x in (known, base, found)]
        for doc_id, length, some, plain, full in zip(block.doc_ids, block.lengths.tolist(), *sums, strict=True):
            yield doc_id, length, some, n_tokens, plain, full

    scored = together(n_blocks, blocks, numbers_in, model_in).flatMap(score)
    try:
        return stored(docs.sparkSession.createDataFrame(scored, schema, verifySchema=False), "language-scores")
    finally:
        opened.unpersist()
        seats.unpersist()


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read_rows(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
