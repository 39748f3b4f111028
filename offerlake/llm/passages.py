"""Passages that documents share, found by compact windows.

A text is read as the sequence of its five-word shingles. Under one hash
function every stretch of text has a smallest shingle, and the Cartesian tree
over the hashes names, for each shingle, the widest stretch in which it is the
smallest: its compact window. All stretches of a passage's length fall into few
such windows. Documents that share a passage have windows with the same
smallest shingle; pairs for which this holds under enough hash functions, with
windows that overlap far enough around it, are verified on their whole texts.

A common phrase may be the smallest shingle of many unrelated windows. So exact
copies have keys of their own: a run almost as long as a passage, begun at a
shingle that is smallest among its neighbours. Whatever shares it is a match.
Near copies have keys for shorter runs: a passage just similar enough differs in
one word of fifty, which leaves about half of it untouched on one side.

Each window links to the smallest document with its key, not to all, so a
passage in n documents costs n links. Windows repeated within one batch are
linked there and never meet in one task.

That document may have the run and nothing else of the passage. So documents
with a half-length run in common, but not the words around it, are also compared
with one another: each links to the smallest one with which it shares a whole
passage around the run, and to further ones that share more of the text there. As
every passage, exact or near copy, keeps such a run, links cover all that any
earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import bounded_cells, map_texts, read, runs_of_equal, save

SHINGLE = 5
HASHES = 4
#: Stand for a hash function in keys of runs, which match without others.
EXACT, HALF = 7, 6
#: An exact run begins at the smallest of so many shingles in a row, half a run at that of more.
STEP, HALF_STEP = 5, 9
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:size], _powers[1][:size]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles, the text of each, its first byte and last byte's end.

    Words are runs without ASCII white space. Bytes count within their text.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    ends = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
    power, inverse = _powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])
    owner = np.searchsorted(begins, starts, side="right") - 1
    n = max(len(words) - SHINGLE + 1, 0)
    found = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        found = found * np.uint64(_BASE) + words[i:i + n]
    whole = owner[:n] == owner[SHINGLE - 1:]
    own = owner[:n][whole]
    return (_mix(found[whole]), own, starts[:n][whole] - begins[own], ends[SHINGLE - 1:][whole] - begins[own])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def compact_windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that are smallest in some stretch of ``width``, and how far each stays so.

    Returns the positions, and the lengths to their left and right over which
    nothing smaller occurs. Only these positions matter for the tree: whatever
    bounds a wide window is smallest in a wider one.
    """
    if len(hashes) < width:
        return (np.zeros(0, np.int64),) * 3
    least = _sliding_least(hashes, width)
    new = owner[:len(least)] == owner[width - 1:]
    new[1:] &= (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1])
    begins = np.flatnonzero(new)
    at = np.unique(begins + hashes[begins[:, None] + np.arange(width)].argmin(1))
    edges = np.flatnonzero(np.diff(owner)) + 1
    low = np.concatenate([[0], edges])[np.searchsorted(edges, at, side="right")]
    high = np.concatenate([edges, [len(owner)]])[np.searchsorted(edges, at, side="right")]
    left, right, stack = low.tolist(), high.tolist(), []
    places, values, first = at.tolist(), hashes[at].tolist(), low.tolist()
    for i, value in enumerate(values):
        while stack and (first[stack[-1]] != first[i] or values[stack[-1]] > value):
            last = stack.pop()
            if first[last] == first[i]:
                right[last] = places[i]
        if stack:
            left[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, at - np.array(left, np.int64), np.array(right, np.int64) - at - 1


def _runs(x: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` shingles, whatever its place."""
    power, inverse = _powers_to(len(x) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * power[:len(x)])])
    return _mix((sums[size:] - sums[:-size]) * inverse[:max(len(x) - size + 1, 0)])


def _half(words: int) -> int:
    """Shingles in a row that one changed word of a passage leaves on the longer side."""
    return max(words // 2 - SHINGLE, HALF_STEP)


def _reach(words: int) -> int:
    """How far a passage goes on at most beyond a half-length run inside it, in shingles."""
    return max(words - SHINGLE + 1 - (_half(words) - HALF_STEP + 1), 0)


def _surroundings(hashes: np.ndarray, owner: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """One hash for all passages around each half-length run: equal only if all words are."""
    edges = np.searchsorted(owner, np.arange(owner[-1] + 2 if len(owner) else 1))
    low = np.maximum(at - _reach(words), edges[owner[at]])
    high = np.minimum(at + _half(words) - HALF_STEP + 1 + _reach(words), edges[owner[at] + 1])
    power, inverse = _powers_to(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
    return _mix((sums[high] - sums[low]) * inverse[low] + (at - low).astype(np.uint64)).view(np.int64)


def exact_runs(hashes: np.ndarray, owner: np.ndarray, width: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of runs, one at least in every stretch of ``width`` shingles.

    Texts with fewer shingles have none. Equal stretches have equal runs.
    """
    size = width - step + 1
    at, _, _ = compact_windows(_mix(hashes), owner, step)
    at = at[at + size <= len(owner)]
    at = at[(owner[at + size - 1] == owner[at]) & (np.bincount(owner)[owner[at]] >= width)]
    return at, _runs(hashes, size)[at]


def half_runs(hashes: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the runs that near copies of ``words`` words keep."""
    at, runs = exact_runs(hashes, owner, _half(words), HALF_STEP)
    return at, (runs & ~np.uint64(7) | np.uint64(HALF)).view(np.int64)


def _agreement(key: np.ndarray) -> np.ndarray:
    """One bit for a key's hash function; all bits for a run."""
    return np.where(key & 7 >= HALF, 0xFF, 1 << (key & 7))


def _linked(key, doc, spot, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key and document: each row's first row of that key, and
    whether both belong to different documents and share a run or overlap over ``words``."""
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    reach = np.minimum(spot >> 16, spot[first] >> 16) + np.minimum(spot & 0xFFFF, spot[first] & 0xFFFF)
    return first, (doc != doc[first]) & ((key & 7 >= HALF) | (reach + SHINGLE >= words))


def _differs(key, spot, first) -> np.ndarray:
    """Whether a half-length run has other surroundings than its key's first row."""
    return (key & 7 == HALF) & (spot != spot[first])


def windows(docs: DataFrame, words: int) -> DataFrame:
    """``key, doc, spot, match``: compact windows of at least ``words`` words.

    ``key`` is the smallest shingle with the hash function in its last three bits, or a run,
    ``spot`` how far the window reaches to both sides, or a hash of what surrounds half a
    run. Within a batch only the first window of a key stays open, and half runs with
    other surroundings; the others already name their match.
    """
    seeds = _mix(np.arange(1, HASHES + 1, dtype=np.uint64))

    def work(ids, texts):
        hashes, owner, _, _ = shingles([t or b"" for t in texts])
        parts, doc_ids = [], np.array(ids, np.int64)
        for f, seed in enumerate(seeds):
            values = _mix(hashes ^ seed)
            at, left, right = compact_windows(values, owner, words - SHINGLE + 1)
            parts.append(((values[at] & ~np.uint64(7) | np.uint64(f)).view(np.int64), doc_ids[owner[at]],
                          np.minimum(left, 0xFFFF) << 16 | np.minimum(right, 0xFFFF)))
        at, runs = exact_runs(hashes, owner, words - SHINGLE + 1)
        parts.append(((runs & ~np.uint64(7) | np.uint64(EXACT)).view(np.int64), doc_ids[owner[at]], np.zeros(len(at), np.int64)))
        at, keys = half_runs(hashes, owner, words)
        parts.append((keys, doc_ids[owner[at]], _surroundings(hashes, owner, at, words)))
        key, doc, spot = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((doc, key))
        key, doc, spot = key[order], doc[order], spot[order]
        first, linked = _linked(key, doc, spot, words)
        linked &= ~_differs(key, spot, first)
        stays = linked | _differs(key, spot, first) | (first == np.arange(len(key)))
        spread = np.where(linked, (_mix(doc.view(np.uint64)).view(np.int64) & ~7) | (key & 7), key)
        return {"key": spread[stays], "doc": doc[stays], "spot": spot[stays],
                "match": pa.array(doc[first][stays], pa.int64(), mask=~linked[stays])}

    return map_texts(docs, ["doc_id", F.col("text").cast("binary")],
                     "key long, doc long, spot long, match long", work)


def window_links(found: DataFrame, words: int) -> DataFrame:
    """``doc, match, f, run``: each window's link to the smallest document with its key.

    ``f`` has a bit for each hash function. ``run`` is the key of half a run
    whose surroundings differ from those in the matched document, else NULL.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names = None, ["doc", "match", "f", "run"]
        for batch in batches:
            open_ = batch.filter(batch.column("match").is_null())
            done = batch.filter(batch.column("match").is_valid())
            yield pa.RecordBatch.from_arrays(
                [done.column("doc"), done.column("match"), pa.array(_agreement(done.column("key").to_numpy())),
                 pa.nulls(done.num_rows, pa.int64())], names)
            if open_.num_rows:
                rows = np.stack([open_.column(c).to_numpy() for c in ("key", "doc", "spot")])
                if held is not None:
                    rows = np.concatenate([held, rows], axis=1)
                first, linked = _linked(*rows, words)
                same = ~_differs(rows[0], rows[2], first)[linked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[1, linked]), pa.array(rows[1, first[linked]]), pa.array(_agreement(rows[0, linked])),
                     pa.array(rows[0, linked], mask=same)], names)
                held = rows[:, first[-1]:first[-1] + 1]

    return (found.repartition("key").sortWithinPartitions("key", "doc")
            .mapInArrow(link, "doc long, match long, f long, run long"))


def shared_around(ones: np.ndarray, others: np.ndarray, open_: np.ndarray, words: int, similarity: float) -> np.ndarray:
    """Which ``open_`` shingles of ``others`` lie in a passage around their run that the same row of ``ones`` has nearly the same.

    Rows hold marks of the shingles in and around the run, 0 beyond the text. At most
    two words more or fewer may stand between the common parts.
    """
    width, reach, size = words - SHINGLE + 1, _reach(words), others.shape[1]
    same = (others == ones) & (others != 0)
    right = np.logical_and.accumulate(same[:, size - reach:], axis=1).sum(axis=1)
    left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
    found = np.zeros(others.shape, bool)
    rows, places = np.flatnonzero(left + right + size - 2 * reach >= _half(words)), np.arange(size)
    for more in (0, 1, -1, 2, -2):  # words that the others have more between the common parts
        if not len(rows):
            break
        both, one = same[rows], ones[rows]
        for part, shift in ((slice(size - reach, size), more), (slice(0, reach), -more)) if more else ():
            moved = np.zeros_like(one)
            moved[:, max(shift, 0):size + min(shift, 0)] = one[:, max(-shift, 0):size - max(shift, 0)]
            both[:, part] |= (others[rows, part] == moved[:, part]) & (moved[:, part] != 0)
        least = similarity * (2 * width + max(-more, 0)) - 1e-9
        some = both.sum(axis=1) * (1 + similarity) >= least
        some[some] = (both[some] & open_[rows[some]] & ~found[rows[some]]).any(axis=1)
        if not some.any():
            continue
        both, at = both[some], rows[some]
        count = np.zeros((len(at), size + 1), np.int32)
        np.cumsum(both, axis=1, out=count[:, 1:])
        common = count[:, width:] - count[:, :-width]
        near = np.zeros((len(at), common.shape[1] + 1), np.int32)
        np.cumsum(common * (1 + similarity) >= least, axis=1, out=near[:, 1:])
        inside = near[:, np.minimum(places + 1, common.shape[1])] > near[:, np.maximum(places - width + 1, 0)]
        found[at] |= both & inside
    return found & open_


def has_earlier(around: np.ndarray, open_: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which rows have an ``open_`` shingle that, with one beside it, an earlier row of their ``group`` has too."""
    pairs = (group.astype(np.uint64)[:, None] << np.uint64(32) | around[:, :-1].astype(np.uint64) << np.uint64(16)
             | around[:, 1:])
    _, first, place = np.unique(pairs, return_index=True, return_inverse=True)
    earlier = first[place].reshape(pairs.shape) // pairs.shape[1] < np.arange(len(pairs))[:, None]
    inside = (around[:, :-1] != 0) & (around[:, 1:] != 0)
    return (earlier & inside & (open_[:, :-1] | open_[:, 1:])).any(axis=1)


def links_in_groups(ids: np.ndarray, around: np.ndarray, group: np.ndarray, words: int,
                    similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their matches, for rows sorted by ``group`` and document.

    All groups are searched at once: in each step, the next row of every group is
    compared with the later ones that still have open shingles.
    """
    begins = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    begin = np.repeat(begins, np.diff(begins, append=len(group)))
    place, open_, left = np.arange(len(ids)) - begin, around != 0, np.arange(len(ids))
    docs, matches, step = [ids[:0]], [ids[:0]], 0
    while True:
        left = left[place[left] > step]
        if len(left) and step and step & (step - 1) == 0:  # now and then, drop rows that nothing left can match
            later = np.flatnonzero((place >= step) & np.isin(group, group[left]))
            left = np.intersect1d(left, later[has_earlier(around[later], open_[later], group[later])])
        if not len(left):
            return np.concatenate(docs), np.concatenate(matches)
        ones = begin[left] + step
        other = ids[left] != ids[ones]
        rows, ones = left[other], ones[other]
        found = shared_around(around[ones], around[rows], open_[rows], words, similarity)
        near = found.any(axis=1)
        docs.append(ids[rows[near]])
        matches.append(ids[ones[near]])
        open_[rows[near]] &= ~found[near]
        left = left[open_[left].any(axis=1)]
        step += 1


def links_around_runs(docs: DataFrame, links: DataFrame, words: int, similarity: float, cell_rows: int = 4096) -> DataFrame:
    """``doc, match``: for each document with half a run whose first document has other
    words around it, the smallest documents that together have all it shares there.

    A document may have one passage around the run in common with the first document, and
    a longer one with another. So it stays open until each shingle it shares has a link.
    """
    rows = links.where("run is not null")
    several = rows.groupBy("run").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high")
    wanted = (rows.join(several, "run", "left_semi").select("run", F.explode(F.array("doc", "match")).alias("doc"))
              .groupBy("doc").agg(F.collect_set("run").alias("runs")))
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary").alias("text")).dropna().join(wanted, "doc")
    reach, size = _reach(words), _half(words) - HALF_STEP + 1

    def surround(ids, texts, runs):
        hashes, owner, _, _ = shingles(texts)
        at, keys = half_runs(hashes, owner, words)
        own = np.split(keys, np.searchsorted(owner[at], np.arange(1, len(ids))))
        asked = np.concatenate([np.isin(k, r) for k, r in zip(own, runs)])
        at, keys = at[asked], keys[asked]
        places = at[:, None] + np.arange(-reach, size + reach)
        inside = np.clip(places, 0, max(len(owner) - 1, 0))
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        around = np.where((places == inside) & (owner[inside] == owner[at][:, None]), marks[inside], np.uint16(0))
        return {"run": keys, "doc": np.array(ids, np.int64)[owner[at]], "around": [a.tobytes() for a in around]}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cells: list[pa.Table]) -> pa.RecordBatch:
            ids = np.concatenate([c.column(1).to_numpy() for c in cells])
            around = np.frombuffer(b"".join(a for c in cells for a in c.column(2).to_pylist()), np.uint16)
            group = np.repeat(np.arange(len(cells)), [c.num_rows for c in cells])
            found = links_in_groups(ids, around.reshape(len(ids), -1), group, words, similarity)
            return pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["doc", "match"])

        held, rows = [], 0
        for cell in runs_of_equal(batches):
            held.append(cell)
            rows += cell.num_rows
            if rows >= cell_rows:
                yield links(held)
                held, rows = [], 0
        if held:
            yield links(held)

    around = save(map_texts(texts, ["doc", "text", "runs"], "run long, doc long, around binary", surround), "around-runs")
    return (bounded_cells(around, ["run"], "doc", cell_rows).select("cell", "doc", "around")
            .repartition("cell").sortWithinPartitions("cell", "doc").mapInArrow(search, "doc long, match long").distinct())


def candidate_pairs(docs: DataFrame, words: int, similarity: float, enough: int) -> DataFrame:
    """``doc, match``: pairs whose windows agree under ``enough`` hash functions, or
    that share a passage around half a run."""
    links = save(window_links(windows(docs, words), words), "window-links")
    agreeing = (links.groupBy("doc", "match").agg(F.bit_or("f").alias("fs"))
                .where(F.bit_count("fs") >= enough).select("doc", "match"))
    return agreeing.unionByName(links_around_runs(docs, links, words, similarity)).distinct()


def _places(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place in ``y`` of each value of ``x``, and whether there is one."""
    order = np.argsort(y, kind="stable")
    place = order[np.minimum(np.searchsorted(y[order], x), len(y) - 1)]
    return place, y[place] == x


def _exact_copies(x: np.ndarray, y: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Stretches of ``width`` shingles or more that ``y`` repeats exactly: begin, end, place in ``y``.

    Together they cover every such stretch of ``x``, wherever in ``y`` it lies.
    """
    place, same = _places(_runs(x, width), _runs(y, width))
    starts, found, i = np.flatnonzero(same), [], 0
    while i < len(starts):
        s, p, size = int(starts[i]), int(place[starts[i]]), width
        while True:
            step = min(size, len(x) - s - size, len(y) - p - size)
            differs = np.flatnonzero(x[s + size:s + size + step] != y[p + size:p + size + step])
            size += int(differs[0]) if len(differs) else step
            if len(differs) or not step:
                break
        found.append((s, s + size, p))
        i = int(np.searchsorted(starts, s + size - width, side="right"))
    return found


def common_passages(a: bytes, b: bytes, words: int, similarity: float) -> list[tuple]:
    """Passages of ``a`` that ``b`` has too, nearly word for word.

    Returns ``(first word, words, first byte, end byte, first word in b,
    similarity)``; the similarity is the Jaccard index of both passages' shingles.
    """
    (x, _, starts, ends), (y, _, _, _) = shingles([a]), shingles([b])
    width = words - SHINGLE + 1
    if len(x) < width or len(y) < width:
        return []
    found = [(s, e - s + SHINGLE - 1, int(starts[s]), int(ends[e - 1]), p, 1.0)
             for s, e, p in _exact_copies(x, y, width)]
    copied = np.zeros(len(x) + 1, bool)
    for s, n, *_ in found:
        copied[s:s + n - SHINGLE + 1] = True
    place, same = _places(x, y)
    long = max(width // 2 - 2, 1)  # one changed word leaves a run of this many shingles
    at, runs = _places(_runs(x, long), _runs(y, long))
    here = np.arange(len(x))
    last = np.maximum.accumulate(np.where(np.append(runs, np.zeros(long - 1, bool)), here, -long))
    place = np.where(here - last < long, at[np.clip(last, 0, len(at) - 1)] + here - last, place)
    count = np.concatenate([[0], np.cumsum(same)])
    dense = count[width:] - count[:-width] >= width * 2 * similarity / (1 + similarity) - 1e-9
    edge = np.diff(np.concatenate([[0], np.cumsum(
        np.bincount(np.flatnonzero(dense), minlength=len(x) + 1)[:len(x) + 1]
        - np.bincount(np.flatnonzero(dense) + width, minlength=len(x) + 1)[:len(x) + 1]) > 0, [0]]).astype(int))
    for s, e in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        inside = s + np.flatnonzero(same[s:e])
        jumps = np.flatnonzero(np.abs(np.diff(place[inside] - inside)) > SHINGLE) + 1
        parts = [inside] + [p for p in np.split(inside, jumps) if len(jumps) and p[-1] - p[0] >= width - 2 * SHINGLE]
        for part in parts:
            s, e = part[0], part[-1] + 1
            if copied[s:e].all():
                continue
            shift = int(np.median(place[part] - part))
            mine, best = np.unique(x[s:e]), (0.0, 0)
            for low, high in ((s + shift, e + shift), (place[part].min(), place[part].max() + 1)):
                other = np.unique(y[max(low, 0):max(high, 0)])
                both = len(np.intersect1d(mine, other, assume_unique=True))
                best = max(best, (both / (len(mine) + len(other) - both), int(max(low, 0))))
            if best[0] >= similarity:
                found.append((int(s), int(e - s) + SHINGLE - 1, int(starts[s]), int(ends[e - 1]), best[1], best[0]))
                if part is inside:
                    break
    return found


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, enough: int = 2) -> DataFrame:
    """``doc_id, first_word, words, first_byte, end_byte, match_doc_id, match_word, similarity``.

    One row for each passage that a document shares with one of smaller id, at
    Jaccard ``similarity`` or more over five-word shingles. Stretches of
    ``words`` words are compared; words at a passage's ends that differ are cut
    off, so it may come out a little shorter. A document may match several others; repeats inside one document
    do not count. Null, empty and shorter texts have no passages; rows with the
    same ``doc_id`` count as one document.
    """
    pairs = save(candidate_pairs(docs, words, similarity, enough), "pairs")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
    sides = (pairs.join(texts.withColumnsRenamed({"doc_id": "doc", "text": "a"}), "doc")
             .join(texts.withColumnsRenamed({"doc_id": "match", "text": "b"}), "match"))
    fields = ("first_word", "words", "first_byte", "end_byte", "match_word", "similarity")

    def work(ids, matches, left, right):
        rows = [(i, m, *p) for i, m, a, b in zip(ids, matches, left, right)
                for p in common_passages(a, b, words, similarity)]
        return dict(zip(("doc_id", "match_doc_id", *fields), zip(*rows))) if rows else dict.fromkeys(
            ("doc_id", "match_doc_id", *fields), [])

    return map_texts(sides, ["doc", "match", "a", "b"],
                     "doc_id long, first_word long, words long, first_byte long, end_byte long, "
                     "match_doc_id long, match_word long, similarity double", work).distinct()


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages; documents left without a word go."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first_byte", "end_byte"))).alias("spans"))
    names = [c for c in docs.columns if c != "text"]
    marked = docs.select("doc_id", F.struct(*names).alias("rest"), F.col("text").cast("binary").alias("text")).join(
        spans, "doc_id", "left")

    def work(rest, texts, spans):
        cut = []
        for text, own in zip(texts, spans):
            kept, at = [], 0
            for span in own or []:
                kept.append(text[at:max(at, span["first_byte"])])
                at = max(at, span["end_byte"])
            cut.append(text if own is None else b"".join([*kept, text[at:]]))
        return {"rest": rest, "text": [t and t.decode() for t in cut]}

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    whole = map_texts(marked, ["rest", "text", "spans"], f"rest struct<{fields}>, text string", work)
    return whole.select("rest.*", "text").select(docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(read(spark, base_dir, "documents"))
