"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts: the last word, the last two words and so on. A context is considered when it occurs
``MIN_COUNT`` times in the training texts, and retained when what follows it differs enough from what follows its own
suffix (a divergence test). A token is predicted from the longest retained suffix state: counts seen there are blended
with the prediction of the next shorter state, down to single-word frequencies with add-one smoothing, which leave room
for one unknown word. So the probabilities of all next tokens always sum to one.

The least count is the same for every corpus, so a larger corpus teaches more contexts. The tree is a table of word
runs: ``share`` is what a run adds to the probability of its last word, ``rest`` the part that a context leaves to the
next shorter one. Texts are kept in blocks, and a block asks for each of its runs once. Its runs are listed a slice at
a time, so that a task holds the runs of few texts, and large tables are scored in turns, so that the disk holds the
questions and answers of a part of the blocks. Only the most frequent runs and
bitmaps of all frequent ones and of the tree are broadcast. They have a bounded size and no say in the result: blocks needn't ask for
the former, and as a run is frequent only if its parts are, the latter spare counting and asking for most others.

Defined results: a NULL, empty or blank text is its end token alone; repeated rows are scored alike, and count as
often as they occur when they are learned from; without training texts every token has probability 1; an empty table
gives no rows; other columns are not carried. Words and runs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import word_hashes
from cohortlens.session import cut_lineage

DEPTH = 2
MIN_COUNT = 3
MIN_DIVERGENCE = 0.002
MIN_EVIDENCE = 10.0
PRIOR_TOKENS = 20.0
BLOCK_TOKENS = 2_000_000
SLICE_TOKENS = 250_000
PART_BYTES = 2_000_000
MAX_BITS = 1 << 29
SHARED_RUNS = 1 << 20
MAX_TURNS = 4
BLOCKS_PER_TURN = 12

# No word is empty, so the hash of nothing stands for the end of a text.
END = np.uint64(xxhash.xxh64_intdigest(b""))
_LOW = (1 << 32) - 1
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def run_hashes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of each run, from those of the run without its last and without its first word: Spark's ``xxhash64``."""
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    h = np.full(len(context), 42, np.uint64)
    for part in (context, suffix):
        h = (h + _P5 + np.uint64(8)) ^ (turn(part * _P2, 31) * _P1)
        h = turn(h, 27) * _P1 + _P4
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
    return h


def _bitmap(runs: DataFrame) -> np.ndarray:
    """Bits that are set at the runs' hashes; a few others are too."""
    bits = min(MAX_BITS, 1 << math.ceil(math.log2(16 * runs.count() + 64)))
    place = F.col("run").bitwiseAND(F.lit(bits - 1))
    bit = F.expr("shiftleft(1L, cast(run & 63 as int))")
    table = runs.groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(bit).alias("set")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[table["slot"].to_numpy()] = table["set"].to_numpy()
    return found.view(np.uint64)


def _most_frequent(tree: DataFrame) -> tuple[np.ndarray, ...]:
    """``run, share, rest`` of the most frequent runs, as many as fit: all runs of a count are in or none."""
    fitting, least = 0, math.inf
    for n, runs in tree.groupBy("n").agg(F.count("*")).orderBy(F.desc("n")).limit(SHARED_RUNS).collect():
        fitting += runs
        if fitting > SHARED_RUNS:
            break
        least = n
    table = tree.where(F.col("n") >= least).select("run", "share", "rest").toArrow()
    order = np.argsort(table["run"].to_numpy())
    return tuple(table[c].to_numpy()[order] for c in ("run", "share", "rest"))


def _find(runs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted runs, -1 where it is missing."""
    if not len(runs):
        return np.full(len(hashes), -1)
    wanted = hashes.view(np.int64)
    at = np.minimum(np.searchsorted(runs, wanted), len(runs) - 1)
    return np.where(runs[at] == wanted, at, -1)


def _may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``PART_BYTES`` of text, so that few words are held at once."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(size // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def _word_places(texts: pa.Array, words: dict[bytes, int]) -> np.ndarray:
    """Each word's place in ``words``, which takes up new ones, and a 0 after each text."""
    # Splitting reads a slice of an array from the wrong place, so the texts are copied first.
    copied = pa.array([text or "" for text in texts.to_pylist()], pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(copied))
    coded = split.flatten().cast(pa.large_binary()).dictionary_encode()
    known = [words.setdefault(w, len(words)) for w in coded.dictionary.to_pylist()]
    places = np.array(known, np.int32)[coded.indices.to_numpy()]
    # White space at either end of a text leaves an empty word.
    real = places != 0
    ends = np.append(0, np.cumsum(real))[split.offsets.to_numpy()[1:]]
    return np.insert(places[real], ends, 0)


def _blocks(documents: DataFrame) -> DataFrame:
    """Texts in blocks: places in the block's own list of words, an end token after each text."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        docs, ids, words = [], [], {b"": 0}

        def block() -> pa.RecordBatch:
            kind = pa.list_(pa.struct([("doc_id", id_kind), ("trains", pa.bool_())]))
            columns = {
                "block": pa.array([next(numbers)], pa.int64()), "docs": pa.array([docs], kind),
                "ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()), "words": pa.array([word_hashes(list(words)).tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            id_kind = batch.schema.field("doc_id").type
            for part in _parts(batch):
                docs.extend(part.select(["doc_id", "trains"]).to_pylist())
                ids.append(_word_places(part.column("text"), words))
                if sum(map(len, ids)) >= BLOCK_TOKENS:
                    yield block()
                    docs, ids, words = [], [], {b"": 0}
        if docs:
            yield block()

    schema = f"block long, docs array<struct<doc_id: {id_type}, trains: boolean>>, ids binary, words binary"
    return documents.select("doc_id", "text", "trains").mapInArrow(encode, schema)


def _runs(ids: np.ndarray, words: np.ndarray, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, the run that ends at each token (-1 for none), and the runs' hashes, contexts and suffixes.

    Runs longer than a word are listed if both their parts may be frequent; none goes past the end of a text.
    """
    at, hashes = ids, words
    yield at, hashes, hashes, hashes
    for bitmap in bitmaps:
        frequent = np.append(_may_hold(bitmap, hashes), False)[at]
        ends = np.flatnonzero(frequent[1:] & frequent[:-1] & (ids[:-1] != 0)) + 1
        found, pairs = pd.factorize(at[ends - 1].astype(np.int64) << 32 | at[ends])
        context, suffix = hashes[pairs >> 32], hashes[pairs & _LOW]
        at, hashes = np.full(len(ids), -1, np.int32), run_hashes(context, suffix)
        at[ends] = found
        yield at, hashes, context, suffix


def _slices(ids: np.ndarray) -> Iterator[slice]:
    """The block's tokens in slices of about ``SLICE_TOKENS``; none parts a text."""
    ends = np.flatnonzero(ids == 0) + 1
    last = np.append(np.diff(ends // SLICE_TOKENS) > 0, True)
    start = 0
    for end in ends[last].tolist():
        yield slice(start, end)
        start = end


def _opened(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and word hashes of a block, read where they lie."""
    return tuple(np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in (("ids", np.int32), ("words", np.uint64)))


def _counts(blocks: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """``(context, suffix, n)``: how often runs one word longer than the last bitmap's occur in training texts."""
    shared = blocks.sparkSession.sparkContext.broadcast(bitmaps)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, words = _opened(batch, i)
                learned = batch.column("docs")[i].values.field("trains").to_numpy(zero_copy_only=False)
                trains = np.repeat(learned, np.diff(np.flatnonzero(ids == 0), prepend=-1))
                # Single words are listed already.
                for part in _slices(ids) if shared.value else [slice(None)]:
                    *_, (at, hashes, context, suffix) = _runs(ids[part], words, shared.value)
                    n = np.bincount(at[trains[part] & (at >= 0)], minlength=len(hashes))
                    seen = n > 0
                    columns = {"context": context[seen].view(np.int64), "suffix": suffix[seen].view(np.int64), "n": n[seen]}
                    yield pa.RecordBatch.from_pydict(columns)

    found = blocks.mapInArrow(tally, "context long, suffix long, n long")
    return found.groupBy("context", "suffix").agg(F.sum("n").alias("n"))


def grow_tree(blocks: DataFrame, depth: int = DEPTH) -> tuple[DataFrame, list[np.ndarray], int, int]:
    """The tree as ``(run, n, share, rest)``, bitmaps of the frequent runs of each length below the longest, and the training
    tokens and types."""
    words = cut_lineage(_counts(blocks, []).select(F.col("suffix").alias("run"), "n"), "word-counts")
    types, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shorter = words.withColumn("p", (F.col("n") + 1) / F.lit(float(tokens + types + 1)))
    levels, last = [], shorter.select("run", "n", F.col("p").alias("share"))
    bitmaps = []
    for _ in range(depth):
        bitmaps.append(_bitmap(shorter.where(F.col("n") >= MIN_COUNT)))
        counts = cut_lineage(_counts(blocks, bitmaps).where(F.col("n") >= MIN_COUNT), "run-counts")
        # Both parts of a frequent run are frequent, so the shorter runs have them.
        before = shorter.where(F.col("n") >= MIN_COUNT)
        followers = counts.join(before.select(F.col("run").alias("suffix"), F.col("p").alias("q")), "suffix")
        seen = before.select(F.col("run").alias("context"), F.col("n").alias("seen"))
        sums = followers.groupBy("context").agg(
            F.sum("n").alias("listed"), F.sum("q").alias("q"), F.sum(F.col("n") * F.log(F.col("n") / F.col("q"))).alias("gain")
        ).join(seen, "context")
        # The sum of p * log(p / q) over the followers listed, and over all others as one.
        left = lambda x: F.least(F.greatest(1 - x, F.lit(1e-12)), F.lit(1.0))
        rest_p, rest_q = left(F.col("listed") / F.col("seen")), left(F.col("q"))
        gain = (F.col("gain") - F.col("listed") * F.log("seen")) / F.col("seen") + rest_p * F.log(rest_p / rest_q)
        kept = sums.withColumn("gain", gain).where((F.col("gain") >= MIN_DIVERGENCE) & (F.col("gain") * F.col("seen") >= MIN_EVIDENCE))
        total = F.col("seen") + PRIOR_TOKENS
        contexts = cut_lineage(kept.select("context", total.alias("total"), ((total - F.col("listed")) / total).alias("rest")), "contexts")
        share = F.coalesce(F.col("n") / F.col("total"), F.lit(0.0))
        shorter = cut_lineage(followers.join(contexts, "context", "left").select(
            F.xxhash64("context", "suffix").alias("run"), "n", share.alias("share"), (share + F.coalesce("rest", F.lit(1.0)) * F.col("q")).alias("p")
        ), "runs")
        levels.append(last.join(contexts, last["run"] == contexts["context"], "left").select("run", "n", "share", F.coalesce("rest", F.lit(1.0)).alias("rest")))
        last = shorter.select("run", "n", "share")
    tree = reduce(DataFrame.unionByName, [*levels, last.withColumn("rest", F.lit(1.0))])
    return cut_lineage(tree.where("share > 0 OR rest < 1"), "suffix-tree"), bitmaps, tokens, types


def score_texts(documents: DataFrame, trains: Column, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """``(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score)`` for every text.

    ``trains`` marks the rows to learn from. Scores are log10 probabilities of whole texts: ``base_score`` from
    single-word frequencies, ``score`` from the suffix tree.
    """
    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    blocks = cut_lineage(_blocks(given), "text-blocks")
    tree, bitmaps, tokens, types = grow_tree(blocks, depth)
    shared = documents.sparkSession.sparkContext.broadcast((bitmaps, _bitmap(tree), _most_frequent(tree)))
    unknown = 1 / (tokens + types + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                bitmaps, in_tree, (frequent, _, _) = shared.value
                ids, words = _opened(batch, i)
                listed = [words]
                for part in _slices(ids):
                    _, *longer = _runs(ids[part], words, bitmaps)
                    listed.extend(hashes[_may_hold(in_tree, hashes)] for _, hashes, _, _ in longer)
                runs = pd.unique(np.concatenate(listed))
                runs = runs[_may_hold(in_tree, runs) & (_find(frequent, runs) < 0)].view(np.int64)
                yield pa.RecordBatch.from_pydict({"block": np.full(len(runs), block), "run": runs})

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = next(texts.itertuples())
        ids, words = np.frombuffer(block.ids, np.int32), np.frombuffer(block.words, np.uint64)
        bitmaps, _, frequent = shared.value
        answers = answers.sort_values("run")
        tables = frequent, tuple(answers[c].to_numpy() for c in ("run", "share", "rest"))

        def values(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Share and rest of the runs, and once more those of no run."""
            share, rest = np.zeros(len(hashes) + 1), np.ones(len(hashes) + 1)
            for runs, shares, rests in tables:
                at = _find(runs, hashes)
                known = np.flatnonzero(at >= 0)
                share[known], rest[known] = shares[at[known]], rests[at[known]]
            return share, rest

        of_words = values(words)

        def totals(ids: np.ndarray) -> tuple[np.ndarray, ...]:
            """Tokens, known tokens and both scores of each text."""
            _, *levels = _runs(ids, words, bitmaps)
            word_share, rest = (v[ids] for v in of_words)
            base = p = np.where(word_share > 0, word_share, unknown)
            for at, hashes, _, _ in levels:
                share, longer_rest = (v[at] for v in values(hashes))
                p = share + np.append(1.0, np.where(ids == 0, 1.0, rest)[:-1]) * p
                rest = longer_rest
            starts = np.append(0, np.flatnonzero(ids == 0)[:-1] + 1)
            measures = np.ones(len(ids), np.int64), (word_share > 0).astype(np.int64), np.log10(base), np.log10(p)
            return tuple(np.add.reduceat(x, starts) for x in measures)

        n_tokens, n_known, base_score, score = map(np.concatenate, zip(*[totals(ids[part]) for part in _slices(ids)], strict=True))
        return pd.DataFrame({
            "doc_id": [d["doc_id"] for d in block.docs], "trains": [d["trains"] for d in block.docs], "n_tokens": n_tokens,
            "n_known": n_known, "train_tokens": tokens, "base_score": base_score, "score": score,
        })

    id_type = given.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    turns = min(MAX_TURNS, 1 + blocks.count() // BLOCKS_PER_TURN)
    scored = []
    for turn in range(turns):
        some = blocks.where(F.pmod(F.xxhash64("block"), F.lit(turns)) == turn)
        answers = some.select("block", "ids", "words").mapInArrow(ask, "block long, run long").join(tree.drop("n"), "run")
        scored.append(cut_lineage(some.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema), "scores"))
    return reduce(DataFrame.unionByName, scored)
