"""Fuzzy removal of passages that repeat across documents, by collinear chaining.

Documents share seeds: runs of five words, of which those with the smallest hash among
neighbours are kept, so any sixteen equal words share one. Each seed is matched with its
first document and the latest ones before its own. Matches between two documents that
keep their order are chained at a cost for gaps, with a Fenwick tree for the best earlier
chain, and the words of each chain are aligned. Passages of 50 words or more that agree in
three quarters of their words are repeats; the first document keeps them.

The parts of a passage may each stand in many other documents, so that no seed leads to
the one that holds it whole. Where shared seeds follow each other closely, every run of 50
words is therefore looked up as well: exact repeats are found however frequent their parts.

Frequent seeds have more earlier places than those. Where they stand outside the passages
found so far, all earlier documents are searched for two different seeds at once: a passage
has two that lie apart, and far fewer documents share both than either. These matches are
chained and aligned like the others. A repeated word or phrase gives pairs of equal seeds,
which very many documents can share. Of those with the same words from the one seed to the
other the first stands for all, and a longer run of one word for shorter ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.storage import stored
from pricebars.llm.text import Texts, Words, as_long, mixed, slices, words

SEED = 5
#: Of so many neighbouring runs, one is a seed.
NEIGHBOURS = 12
MIN_WORDS = 50
MIN_EQUAL = 0.75
#: With so many places right before its own is a seed matched at first, besides the first one.
LATEST = 8
#: Words that a passage can have outside the seeds at its ends: a chain spans the others.
SLACK = SEED + 2 * NEIGHBOURS + SEED
#: Two seeds of a passage are looked up together if they are at most so many words apart.
PAIR_WORDS = 66
#: Bits that tell which pairs of seeds are looked up; a shared bit costs time only.
PAIR_BITS = 1 << 26
#: What a chain loses per word that it skips in either document; a seed is worth SEED.
GAP_COST = 0.1
#: An alignment ends where mismatches outweigh matches by so many words.
MAX_DROP = 8
#: Texts whose words are hashed at a time; each byte takes some fifty in memory.
SLICE_BYTES = 1_000_000
#: Documents whose matches or chains are in memory at a time.
BATCH_ROWS = 500
#: Words on either side of a chain that an alignment may reach into.
MARGIN = 40


def _seeds(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word (counted over all texts) of every seed.

    Within a run of one repeated word all seeds are equal; some of them stand for the run.
    """
    grams, inside = found.grams(SEED)
    least, span = np.where(inside, grams, np.uint64(2**64 - 1)), 1
    while span < NEIGHBOURS <= len(grams):
        step = min(span, NEIGHBOURS - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    # A run is a seed if it is the smallest of any full set of neighbours.
    kept = np.zeros(len(grams), bool)
    for k in range(NEIGHBOURS if len(grams) >= NEIGHBOURS else 0):
        kept[k : k + len(least)] |= grams[k : k + len(least)] == least
    at = np.flatnonzero(kept & inside)
    again = np.zeros(len(at) + 1, bool)
    again[1:-1] = (np.diff(at) == 1) & (grams[at[1:]] == grams[at[:-1]])
    begin = np.maximum.accumulate(np.where(again[:-1], 0, np.arange(len(at))))
    at = at[~again[:-1] | ~again[1:] | ((np.arange(len(at)) - begin) % NEIGHBOURS == 0)]
    return grams[at], np.searchsorted(found.first, at, "right") - 1, at


def _emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in slices(batches, SLICE_BYTES):
        found = words(texts, lower=True)
        seeds, row, at = _seeds(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(as_long(seeds)), pa.array(texts.ids[row]), pa.array(at - found.first[row], pa.int64())],
            ["seed", "doc_id", "place"],
        )


def _pairs(seeds: np.ndarray, row: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and second seed of all pairs in one text, ``least`` to PAIR_WORDS words apart."""
    low, high = np.searchsorted(at, at + least), np.searchsorted(at, at + PAIR_WORDS, "right")
    n = high - low
    one = np.repeat(np.arange(len(at)), n)
    two = np.arange(len(one)) + np.repeat(low - np.cumsum(n) + n, n)
    kept = row[one] == row[two]
    one, two = one[kept], two[kept]
    return mixed(mixed(seeds[one]) + seeds[two]), one, two


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys & np.uint64(PAIR_BITS - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _longest_equal(seeds: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of equal seeds that lie in no longer pair of the same seed."""
    order = np.lexsort((two, one, seeds[one]))
    one, two = one[order], two[order]
    last = np.r_[one[1:] != one[:-1], True][: len(one)]
    one, two = one[last], two[last]
    new = np.r_[True, two[1:] != two[:-1]][: len(one)]
    return one[new], two[new]


def _emit_pairs(bits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of seeds, where the bits of both and of the pair are set: (pair, source, there, form).

    ``there`` has the places of both seeds. If these are equal, it also has those between, and
    ``form`` is the hash of all words from one to the other, or 0 if all are the same word.
    """
    for texts in slices(batches, SLICE_BYTES):
        found = words(texts, lower=True)
        seeds, row, at = _seeds(found)
        kept = _is_set(bits, seeds)
        seeds, row, at = seeds[kept], row[kept], at[kept]
        # Words may be missing between the two.
        keys, one, two = _pairs(seeds, row, at, MIN_WORDS - SLACK - MAX_DROP)
        kept = _is_set(bits, keys)
        one, two = one[kept], two[kept]
        equal = seeds[one] == seeds[two]
        first, last = _longest_equal(seeds, one[equal], two[equal])
        one, two = one[~equal], two[~equal]
        places = at - found.first[row]
        there = np.stack([places[one], places[two]], 1).tolist()
        there += [places[a : b + 1][seeds[a : b + 1] == seeds[a]].tolist() for a, b in zip(first.tolist(), last.tolist())]
        changes = np.r_[0, np.cumsum(found.codes[1:] != found.codes[:-1])]
        form = np.where(changes[at[first]] == changes[at[last] + SEED - 1], 0, as_long(found.spans(at[first], at[last] + SEED)))
        one, two = np.r_[one, first], np.r_[two, last]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(as_long(mixed(mixed(seeds[one]) + seeds[two]))), pa.array(texts.ids[row[one]]), pa.array(there, pa.list_(pa.int64())),
                pa.array(np.r_[np.zeros(len(one) - len(form), np.int64), form], mask=np.arange(len(one)) < len(one) - len(form)),
            ],
            ["pair", "source", "there", "form"],
        )


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches (place here, place there) that rise in both, best first.

    A match belongs to one chain at most. Equal chains go to the one that ends first.
    """
    matches = sorted(set(matches))
    rank = {y: k + 1 for k, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    scores, before, waiting = [], [], []
    for k, (x, y) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < x:
            j = waiting.pop(0)
            value, at = (scores[j] + GAP_COST * sum(matches[j]), j), rank[matches[j][1]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
        best, at = (float("-inf"), -1), rank[y] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        scores.append(SEED + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(k)
    used, chains = set(), []
    for k in sorted(range(len(matches)), key=lambda k: (-scores[k], k)):
        found = []
        while k >= 0 and k not in used:
            used.add(k)
            found.append(matches[k])
            k = before[k]
        if found:
            chains.append(found[::-1])
    return chains


def _shared_runs(places: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last places where MIN_WORDS words can begin that have shared seeds all along."""
    places = np.unique(places)
    cuts = np.flatnonzero(np.diff(places) > NEIGHBOURS) + 1
    first, last = places[np.r_[0, cuts]], places[np.r_[cuts, len(places)] - 1]
    # Either end of a passage is less than NEIGHBOURS runs of words away from a seed.
    begin, end = np.maximum(first - NEIGHBOURS + 1, 0), last + NEIGHBOURS - 1 + SEED - MIN_WORDS
    kept = begin <= end
    return begin[kept].tolist(), end[kept].tolist()


def _paired(places: np.ndarray, more: np.ndarray) -> list[int]:
    """Twice the places, plus ``more``, of seeds that can form a pair of which one has ``more``."""
    if not more.any():
        return []
    order = np.argsort(places)
    places, more = places[order], more[order]
    count, near, other = np.r_[0, np.cumsum(more)], np.zeros(len(places), bool), np.zeros(len(places), bool)
    for low, high in ((MIN_WORDS - SLACK, PAIR_WORDS), (-PAIR_WORDS, SLACK - MIN_WORDS)):
        a, b = np.searchsorted(places, places + low), np.searchsorted(places, places + high, "right")
        near |= count[b] > count[a]
        other |= b > a
    return (places * 2 + more)[near | (more & other)].tolist()


def _longest_chains(found: list[tuple]) -> list[tuple]:
    """Chains (source, here, there) without those inside of a gapless longer one."""
    kept, whole = [], []
    for source, here, there in sorted(found, key=lambda c: (c[1][0] - c[1][-1], c[0])):
        if any(a <= here[0] and here[-1] <= b for a, b in whole):
            continue
        kept.append((source, here, there))
        if here[-1] + SEED - here[0] >= MIN_WORDS and here[-1] - here[0] == there[-1] - there[0]:
            x, y = np.diff(here), np.diff(there)
            if (x == y).all() and x.max() <= NEIGHBOURS:
                whole.append((here[0], here[-1]))
    return kept


def _emit_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains long enough to be a passage: (doc_id, source, here, there).

    A row without source has the places between which whole passages are to be looked up, or
    (without ``there``) twice the places of seeds to be looked up in pairs, plus one where a
    seed has more earlier places than it was matched with.
    """
    for batch in batches:
        rows = []
        for doc_id, listed in zip(batch.column("doc_id").to_pylist(), batch.column("matches")):
            places, owners = listed.values.field(0).to_numpy(), listed.values.field(1)
            begin, end = _shared_runs(places)
            if begin:
                rows.append((doc_id, None, begin, end))
            more = _paired(places, listed.values.field(2).to_numpy(zero_copy_only=False))
            if more:
                rows.append((doc_id, None, more, None))
            x = np.repeat(places, owners.value_lengths().to_numpy())
            if not len(x):
                continue
            owners = owners.flatten()
            names, source = np.unique(owners.field(0).to_numpy(zero_copy_only=False), return_inverse=True)
            order = np.lexsort((x, source))
            x, y, source = x[order], owners.field(1).to_numpy()[order], source[order]
            starts = np.flatnonzero(np.r_[True, np.diff(source) > 0])
            ends = np.r_[starts[1:], len(source)]
            far = x[ends - 1] - x[starts] + SLACK >= MIN_WORDS
            # Matches that rise in both documents by small steps are one chain.
            right, down = np.diff(x), np.diff(y)
            breaks = np.r_[0, np.cumsum((right <= 0) | (down <= 0) | (GAP_COST * (right + down) >= SEED))]
            found = []
            for a, b in zip(starts[far].tolist(), ends[far].tolist()):
                if breaks[a] == breaks[b - 1]:
                    found.append((names[source[a]], x[a:b].tolist(), y[a:b].tolist()))
                    continue
                for links in chain(list(zip(x[a:b].tolist(), y[a:b].tolist()))):
                    if links[-1][0] - links[0][0] + SLACK >= MIN_WORDS:
                        found.append((names[source[a]], [p for p, _ in links], [p for _, p in links]))
            rows += [(doc_id, *c) for c in _longest_chains(found)]
        if rows:
            ids = batch.column("doc_id").type
            kinds = [ids, ids, pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "source", "here", "there"])


def _emit_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of MIN_WORDS words between the given places of each text: (run, doc_id, place)."""
    for batch in batches:
        begins, ends, at = batch.column("here").to_pylist(), batch.column("there").to_pylist(), 0
        for texts in slices([batch.select(["doc_id", "text"])], SLICE_BYTES):
            found = words(texts, lower=True)
            runs, inside = found.grams(MIN_WORDS)
            kept = np.zeros(len(runs), bool)
            for first, begin, end in zip(found.first.tolist(), begins[at : at + len(texts)], ends[at : at + len(texts)]):
                for a, b in zip(begin, end):
                    kept[first + a : first + b + 1] = True
            at += len(texts)
            places = np.flatnonzero(kept & inside)
            row = np.searchsorted(found.first, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(as_long(runs[places])), pa.array(texts.ids[row]), pa.array(places - found.first[row], pa.int64())],
                ["run", "doc_id", "place"],
            )


def _codes(text: str) -> tuple[Words, np.ndarray]:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    found = words(Texts(np.zeros(1, np.int64), data, np.array([0, len(data)])), lower=True)
    return found, found.codes


def _emit_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each chain the hashed words of its source, with a margin, and where they begin."""
    for batch in batches:
        begins, codes, known = [], [], (None, None)
        for source, text, there in zip(batch.column("source").to_pylist(), batch.column("text"), batch.column("there")):
            if known[0] != source:
                known = (source, _codes(text.as_py())[1])
            places = there.values.to_numpy()
            begin = max(int(places[0]) - MARGIN, 0)
            begins.append(begin)
            codes.append(as_long(known[1][begin : int(places[-1]) + SEED + MARGIN]))
        out = [batch.column(c) for c in ("doc_id", "source", "here", "there")]
        yield pa.RecordBatch.from_arrays(
            [*out, pa.array(begins, pa.int64()), pa.array(codes, pa.list_(pa.int64()))], ["doc_id", "source", "here", "there", "begin", "codes"]
        )


def _reach(a: list[int], b: list[int]) -> int:
    """How many words an alignment extends, mismatches allowed: to the best score before it drops."""
    best = score = reached = 0
    for n, (x, y) in enumerate(zip(a, b), 1):
        score += 1 if x == y else -1
        if score > best:
            best, reached = score, n
        elif best - score > MAX_DROP:
            break
    return reached


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence.

    Each bit of ``row`` stands for a word of ``a``; it is cleared where the length grows.
    """
    if a == b:
        return len(a)
    where: dict[int, int] = {}
    for k, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << k
    row = every = (1 << len(a)) - 1
    for x in b:
        same = row & where.get(x, 0)
        row = ((row + same) | (row - same)) & every
    return len(a) - row.bit_count()


def align(codes: list[int], other: list[int], here: list[int], there: list[int]) -> list[tuple[int, int]]:
    """Passages (first word, end) of ``codes`` that repeat ``other`` along a chain.

    Where the words between two seeds mostly differ, the passage is split.
    """
    parts, start, equal = [], 0, SEED
    a, b = codes[here[0] : here[-1] + SEED], other[there[0] : there[-1] + SEED]
    if a == b:
        parts, start = [(0, len(here) - 1, len(a))], len(here)
    for k in range(start + 1, len(here) + 1):
        if k < len(here):
            a, b = codes[here[k - 1] + SEED : here[k] + SEED], other[there[k - 1] + SEED : there[k] + SEED]
            same = _common(a, b)
            if max(len(a), len(b)) - same <= MAX_DROP + same:
                equal += same
                continue
        parts.append((start, k - 1, equal))
        start, equal = k, SEED
    passages = []
    for first, last, equal in parts:
        a, b = here[first], there[first]
        before = _reach(codes[max(a - MARGIN, 0) : a][::-1], other[max(b - MARGIN, 0) : b][::-1])
        c, d = here[last] + SEED, there[last] + SEED
        after = _reach(codes[c : c + MARGIN], other[d : d + MARGIN])
        size = c + after - a + before
        if size >= MIN_WORDS and equal + before + after >= MIN_EQUAL * size:
            passages.append((a - before, c + after))
    return passages


def _open_pairs(found: Words, marked: list[int], passages: list[list[int]]) -> tuple[np.ndarray, ...]:
    """Pairs of ``marked`` seeds outside ``passages``: keys, first and second places, and the seeds."""
    at = np.unique(np.array(marked, np.int64))
    covered = np.zeros(len(found.codes), bool)
    for a, b in passages:
        covered[max(a - SEED + 1, 0) : b] = True
    at = at[~covered[at // 2]]
    at, more = at // 2, at % 2 == 1
    if not more.any():
        return (np.zeros(0, np.int64),) * 4
    seeds = found.grams(SEED)[0][at]
    keys, one, two = _pairs(seeds, np.zeros(len(at)), at, MIN_WORDS - SLACK)
    kept = more[one] | more[two]
    keys, one, two = keys[kept], one[kept], two[kept]
    return as_long(keys), at[one], at[two], as_long(np.unique(seeds[np.r_[one, two]]))


def _emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages along the chains of each text, their sources, and the pairs of seeds still to be looked up.

    A passage has its first word and end, and where these lie in the text's bytes.
    """
    for batch in batches:
        rows = []
        for text, chains in zip(batch.column("text").to_pylist(), batch.column("chains")):
            found, codes = _codes(text or "")
            passages, sources, more = [], set(), []
            names, begins = (chains.values.field(k).to_pylist() for k in (0, 3))
            here, there, others = (chains.values.field(k) for k in (1, 2, 4))
            whole, codes = np.zeros(len(codes), bool), as_long(codes).tolist()
            for k in (k for k, begin in enumerate(begins) if begin is None):
                if names[k] is None:
                    more += here[k].values.to_pylist()
                    continue
                for a in here[k].values.to_pylist():
                    passages.append((a, a + MIN_WORDS))
                    whole[a : a + MIN_WORDS] = True
                sources.add(names[k])
            for k in (k for k, begin in enumerate(begins) if begin is not None):
                mine = here[k].values.to_numpy().tolist()
                # An alignment reaches no further than this.
                if whole[max(mine[0] - MARGIN, 0) : mine[-1] + SEED + MARGIN].all():
                    continue
                new = align(codes, others[k].values.to_numpy().tolist(), mine, (there[k].values.to_numpy() - begins[k]).tolist())
                passages += new
                sources |= {names[k]} if new else set()
            passages = _merged(passages)
            pairs = _open_pairs(found, more, passages) if more else ([],) * 4
            rows.append(([[a, b, int(found.starts[a]), int(found.ends[b - 1])] for a, b in passages], sorted(sources), *pairs))
        if rows:
            places = pa.list_(pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.list_(places), pa.list_(batch.column("doc_id").type), *[places] * 4])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "passages", "sources", "pairs", "here", "here_too", "seeds"])


def _merged(passages: list) -> list[list[int]]:
    """Passages (first word, end, and perhaps both in bytes) without overlaps."""
    merged: list[list[int]] = []
    for new in sorted(passages):
        if merged and new[0] <= merged[-1][1]:
            merged[-1][1::2] = max(merged[-1][1::2], list(new[1::2]))
        else:
            merged.append(list(new))
    return merged


def _emit_cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, passages, sources in zip(*(batch.column(c).to_pylist() for c in ("text", "passages", "sources"))):
            merged = _merged(passages or [])
            if merged:
                data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
                for _, _, start, end in merged:
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
            rows.append((text, [p[:2] for p in merged], sorted(set(sources or []))))
        if rows:
            ids = batch.column("row").type.field("doc_id").type
            kinds = [pa.string(), pa.list_(pa.list_(pa.int64())), pa.list_(ids)]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "text", "passages", "sources"])


def _chains(matches: DataFrame, kind: str, name: str) -> DataFrame:
    """Chains of ``matches`` (doc_id, place, owners, more)."""
    listed = matches.groupBy("doc_id").agg(F.collect_list(F.struct("place", "owners", "more")).alias("matches"))
    return stored(listed.mapInArrow(_emit_chains, f"doc_id {kind}, source {kind}, here array<long>, there array<long>"), name, BATCH_ROWS)


def _with_sources(chains: DataFrame, docs: DataFrame, kind: str) -> DataFrame:
    """``chains`` with the words of their sources."""
    sources = docs.select(F.col("doc_id").alias("source"), "text")
    return chains.join(sources, "source").select("doc_id", "source", "here", "there", "text").mapInArrow(
        _emit_sources, f"doc_id {kind}, source {kind}, here array<long>, there array<long>, begin long, codes array<long>"
    )


def _passages(chains: DataFrame, docs: DataFrame, kind: str, name: str) -> DataFrame:
    """Passages, sources and open pairs of seeds of every document that has ``chains``."""
    listed = chains.groupBy("doc_id").agg(F.collect_list(F.struct("source", "here", "there", "begin", "codes")).alias("chains"))
    aligned = docs.select("doc_id", "text").join(listed, "doc_id").mapInArrow(
        _emit_passages,
        f"doc_id {kind}, passages array<array<long>>, sources array<{kind}>, pairs array<long>, here array<long>, here_too array<long>, seeds array<long>",
    )
    return stored(aligned, name, BATCH_ROWS)


def _pair_matches(passages: DataFrame, docs: DataFrame, kind: str) -> DataFrame | None:
    """Matches of the open pairs of seeds with all earlier documents; None if no pair is open."""
    pairs = passages.selectExpr("doc_id", "inline(arrays_zip(pairs, here, here_too))").withColumnRenamed("pairs", "pair")
    slot = F.col("key").bitwiseAND(F.lit(PAIR_BITS - 1)) + 1
    parts = passages.selectExpr("explode(concat(pairs, seeds)) as key").groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    if not parts:
        return None
    bits = np.zeros(PAIR_BITS // 8, np.uint8)
    for part, held in parts:
        bits[(part - 1) * len(held) : part * len(held)] = np.frombuffer(held, np.uint8)
    held = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(partial(_emit_pairs, bits), f"pair long, source {kind}, there array<long>, form long")
    held = stored(held, "held-pairs")
    different = pairs.join(held.where("form is null"), "pair").where("source < doc_id")
    matches = different.selectExpr("doc_id", "source", "inline(array(struct(here as place, there[0] as there), struct(here_too as place, there[1] as there)))")
    # A repeated word or phrase: the first document of each form, of one word the longest run before.
    first = held.where("form is not null").groupBy("pair", "form", F.expr("there[size(there) - 1] - there[0]").alias("length")).agg(F.min(F.struct("source", "there")).alias("first"))
    places = pairs.selectExpr("doc_id", "pair", "explode(array(here, here_too)) as place").distinct()
    repeated = places.select("doc_id", "pair").distinct().join(first, "pair").where("first.source < doc_id").groupBy("doc_id", "pair", "form").agg(F.max_by("first", "length").alias("first"))
    repeated = places.join(repeated, ["doc_id", "pair"]).selectExpr("doc_id", "first.source as source", "place", "explode(first.there) as there")
    return matches.unionByName(repeated).groupBy("doc_id", "place").agg(F.collect_set(F.struct("source", "there")).alias("owners")).withColumn("more", F.lit(False))


def _cleaned(docs: DataFrame) -> DataFrame:
    """row (all columns of ``docs`` but text), text, passages and sources."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    seeds = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_emit_seeds, f"seed long, doc_id {kind}, place long")
    same = Window.partitionBy("seed").orderBy("doc_id", "place")
    held = F.struct(F.col("doc_id").alias("source"), F.col("place").alias("there"))
    latest = [f"latest_{k}" for k in range(1, LATEST + 1)]
    owners = F.filter(F.array_distinct(F.array("first", *latest)), lambda o: o["source"] < F.col("doc_id"))
    more = F.col("unmatched").isNotNull() & (F.col("first.source") < F.col("doc_id"))
    matches = (
        seeds.select(
            "*", F.first(held).over(same).alias("first"), F.lead("place").over(same).alias("next"), F.lag("place", LATEST + 2).over(same).alias("unmatched"),
            *(F.lag(held, k).over(same).alias(c) for k, c in enumerate(latest, 1)),
        )
        .where("next is not null or latest_1 is not null")
        .select("doc_id", "place", owners.alias("owners"), more.alias("more"))
    )
    found = _chains(matches, kind, "passage-chains")
    runs = found.where("source is null and there is not null").join(docs.select("doc_id", "text"), "doc_id").mapInArrow(_emit_whole, f"run long, doc_id {kind}, place long")
    whole = (
        runs.withColumn("source", F.first("doc_id").over(Window.partitionBy("run").orderBy("doc_id"))).where("source <> doc_id")
        .groupBy("doc_id", "source").agg(F.collect_list("place").alias("here"))
    )
    without_words = ["doc_id", "source", "here", "cast(null as array<long>) as there", "cast(null as long) as begin", "cast(null as array<long>) as codes"]
    whole = stored(whole.selectExpr(*without_words), "whole-passages")
    unmatched = found.where("source is null and there is null").selectExpr(*without_words)
    chained = stored(_with_sources(found.where("source is not null"), docs, kind), "chained-passages", BATCH_ROWS)
    passages = _passages(chained.unionByName(whole).unionByName(unmatched), docs, kind, "passages")
    rest = _pair_matches(passages, docs, kind)
    if rest is not None:
        chains = _chains(rest, kind, "pair-chains").where("source is not null")
        passages = passages.unionByName(_passages(_with_sources(chains, docs, kind), docs, kind, "pair-passages"))
    listed = passages.where("size(passages) > 0").groupBy("doc_id").agg(
        F.flatten(F.collect_list("passages")).alias("passages"), F.flatten(F.collect_list("sources")).alias("sources")
    )
    return texts.join(listed, "doc_id", "left").select("row", "text", "passages", "sources").mapInArrow(
        _emit_cleaned,
        f"row {texts.schema['row'].dataType.simpleString()}, text string, passages array<array<long>>, sources array<{kind}>",
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Text without repeated passages, for every row of ``docs`` (doc_id, text).

    Returns doc_id, text, passages (first word and end of each one removed) and sources
    (the documents that keep them, each with a smaller doc_id). Null texts stay null;
    short texts and those with a null doc_id stay as they are. Rows that repeat a doc_id
    with its text count as one document.
    """
    return _cleaned(docs.select("doc_id", "text")).select("row.doc_id", "text", "passages", "sources")


def with_passages_removed(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without the passages that earlier documents hold.

    A row of which no word is left goes; one that had none before stays.
    """
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.size("passages") == 0)
    return _cleaned(docs).where(left).select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
