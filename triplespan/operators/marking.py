"""Marking the names in one block of sentences.

These Python functions travel to the executors with the jobs that use them, so the package only
has to be installed where the jobs are started.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def without_overlaps(places: list[tuple[int, int]]) -> list[bool]:
    """Which places (start, end) stay: longest first, then leftmost, each only when it shares no
    token with one kept before."""
    kept, taken = [False] * len(places), set()
    for i in sorted(range(len(places)), key=lambda i: (places[i][0] - places[i][1], places[i][0])):
        start, end = places[i]
        # Those kept before are no shorter, so one that overlaps holds the first or last token.
        if start not in taken and end - 1 not in taken:
            kept[i] = True
            taken.update(range(start, end))
    return kept


def codes(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each value in ``known``, or -1."""
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and how many each text has."""
    split = pc.split_pattern(texts.cast(pa.large_string()).combine_chunks(), " ")
    return split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)


def short_places(token: np.ndarray, ends: np.ndarray, root: np.ndarray, name: np.ndarray, lengths: np.ndarray, name_root: np.ndarray):
    """(start, end, name) of every name in the texts, by numbers in place of words.

    ``token``, ``ends`` and ``root``: the word at each place, where its text ends, and its scope.
    ``name``, ``lengths`` and ``name_root``: the words of all names, how many each has, and its scope.
    The names form a tree of words, and all places go down in it together, a word at a time."""
    size = max(token.max(initial=0), name.max(initial=0)) + 1
    first = np.cumsum(lengths) - lengths
    names, at_name = np.arange(len(lengths)), name_root
    places, at_place = np.flatnonzero(root >= 0), root[root >= 0]
    found = []
    for depth in range(int(lengths.max(initial=0))):
        more = lengths[names] > depth
        names, at_name = names[more], at_name[more]
        branches, at_name = np.unique(at_name * size + name[first[names] + depth], return_inverse=True)
        inside = places + depth < ends[places]
        places, at_place = places[inside], at_place[inside]
        wanted = at_place * size + token[places + depth]
        at_place = np.minimum(np.searchsorted(branches, wanted), len(branches) - 1)
        met = branches[at_place] == wanted
        places, at_place = places[met], at_place[met]
        complete = np.full(len(branches), -1)
        whole = lengths[names] == depth + 1
        complete[at_name[whole]] = names[whole]
        here = complete[at_place]
        found.append((places[here >= 0], places[here >= 0] + depth + 1, here[here >= 0]))
    return [np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found)] or [np.empty(0, np.int64)] * 3


def mark_block(texts: pa.Table, names: pa.Table) -> pa.Table:
    """The places of ``names`` (``matching.names_by_block``) in the sentences of one block."""
    token, sizes = words(texts["text"])
    token = token.dictionary_encode()
    last = np.cumsum(sizes)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    placed = pc.is_valid(names["sid"]).to_numpy()
    short, long = np.flatnonzero(~placed), np.flatnonzero(placed)

    # Names with a word that the block lacks are nowhere in it.
    name, lengths = words(names["key"].take(pa.array(short)))
    name = codes(name, token.dictionary)
    there = np.ones(len(short), bool)
    there[np.repeat(np.arange(len(short)), lengths)[name < 0]] = False
    name, short, lengths = name[np.repeat(there, lengths)], short[there], lengths[there]
    scopes = pc.unique(names["scope"])
    root = codes(texts["scope"], scopes)[sentence]
    name_root = codes(names["scope"], scopes)[short]
    start, end, found = short_places(token.indices.to_numpy().astype(np.int64), last[sentence], root, name, lengths, name_root)

    holder = codes(names["sid"].take(pa.array(long)), texts["sid"].combine_chunks())
    before = (last - sizes)[holder]
    start = np.concatenate([start, before + names["st"].to_numpy()[long].astype(np.int64) - 1])
    end = np.concatenate([end, before + names["en"].to_numpy()[long].astype(np.int64)])
    found = np.concatenate([short[found], long])
    order = np.lexsort((end, start))
    start, end, found = start[order], end[order], found[order]

    # Most places meet no other.
    kept = np.ones(len(start), bool)
    meets = start[1:] < np.maximum.accumulate(end)[:-1]
    several = np.flatnonzero(np.append(meets, False) | np.append(False, meets)) if len(start) else []
    kept[several] = without_overlaps(list(zip(start[several].tolist(), end[several].tolist())))

    row = sentence[start]
    out = texts.select(["scope", "subj", "sent_id"]).take(pa.array(row))
    first = (last - sizes)[row]
    for column, values in (("st", start - first + 1), ("en", end - first)):
        out = out.append_column(column, pa.array(values.astype(np.int32)))
    return out.append_column("key", names["key"].take(pa.array(found))).append_column("kept", pa.array(kept))
