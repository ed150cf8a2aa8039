"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

The ways to cut a text into known pieces form a lattice.  A path's probability falls with
the ranks of its pieces, and the sum over all paths is known at every character.  Sampling
is top-down with Gumbel noise: the best perturbed value of the whole lattice is drawn first
and handed down to the path that holds it; everything that branches off this path keeps a
value of its own below it.  Taking the branch with the largest value next (an A* search
whose bounds are exact) gives the k best perturbed paths, which are k distinct samples
without replacement.  The best value left over turns each path's probability into its
chance of being among the k.

The noise is a function of the row's key, so a repeated run gives the same samples.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.words import as_array, blocks, mix

SPACE = "▁"
#: Stands for a literal SPACE sign in a text, which no piece may match.
_LITERAL = "\udfff"
#: A stretch without spaces is cut after this many characters, so that sums stay in range.
_STRETCH = 256
#: Text bytes whose lattices are in memory at once; a lattice takes hundreds of times its text.
_TEXT_BYTES = 1 << 19
#: Characters of known stretches beyond which their lattices are dropped and built anew.
_KNOWN_LETTERS = 1 << 20
#: Log-probability that a character costs on average; it keeps sums over paths near 1.
_TILT = 2.0
#: Characters after which sums over paths are brought back near 1.
_RESCALE = 64
#: Slots of a table of beginnings, as a power of two.
_SLOTS = 18


class Pieces:
    """A vocabulary file's pieces as a tree of their beginnings, followed for many characters at once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.first_byte = next(k for k in range(size) if model.is_byte(k))
        names = [model.id_to_piece(k) for k in range(size)]
        usable = {
            name: k for k, name in enumerate(names)
            if not (SPACE in name[1:] or model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))
        }
        beginnings = sorted({name[:n] for name in usable for n in range(len(name) + 1)})  # the empty one is first
        number = {beginning: k for k, beginning in enumerate(beginnings)}
        self.longest = max(map(len, usable))
        self.ids = np.array([usable.get(beginning, -1) for beginning in beginnings], dtype=np.int32)
        self.weights = np.array(
            [math.exp(_TILT * len(x)) / (50 - model.get_score(usable[x])) if x in usable else 0 for x in beginnings], dtype=np.float32
        )
        self._keys = np.array([-1, *(number[x[:-1]] << 21 | ord(x[-1]) for x in beginnings[1:])])
        # Beginnings that lose their slot in one table are in the next.
        self._tables: list[np.ndarray] = []
        left = np.arange(1, len(beginnings), dtype=np.int32)
        while len(left):
            table = np.zeros(1 << _SLOTS, dtype=np.int32)
            slots = self._slot(self._keys[left], len(self._tables))
            table[slots] = left
            self._tables.append(table)
            left = left[table[slots] != left]
        self.decoded = [
            bytes([k - self.first_byte]) if model.is_byte(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)
        ]

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * table * 0x632BE59BD9B4E019 & (1 << 64) - 1)
        return (keys.view(np.uint64) * factor >> np.uint64(64 - _SLOTS)).view(np.int64)

    def longer(self, beginnings: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Each beginning with one more letter, or 0 if no piece begins so."""
        keys = beginnings.astype(np.int64) << 21 | letters
        found = self._tables[0][self._slot(keys, 0)]
        missed = np.flatnonzero(self._keys[found] != keys)
        for number, table in enumerate(self._tables[1:], 1):
            missed = missed[found[missed] > 0]  # whatever is in a later table met a taken slot here
            found[missed] = table[self._slot(keys[missed], number)]
            missed = missed[self._keys[found[missed]] != keys[missed]]
        found[missed] = 0
        return found


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    """The vocabulary, read once by a Python process that runs several tasks."""
    return Pieces(path)


@dataclass
class Lattice:
    """Edges of the lattices of distinct stretches; those that begin at the same character are neighbours."""

    start: np.ndarray  # first edge of each stretch
    first: np.ndarray  # first edge of each character
    following: np.ndarray  # first edge of the character after an edge, or -1 at the end of its stretch
    left: np.ndarray  # characters from an edge's begin to the end of its stretch
    token: np.ndarray  # id, or -character if it has to be spelled in several bytes
    upto: np.ndarray  # probability of an edge or one before it at the same character, times 2**64
    log: np.ndarray  # log-probability of an edge at its character


def build_lattice(stretches: list[str], pieces: Pieces) -> Lattice:
    # A space, which no piece has, stands after each stretch.
    letters = np.frombuffer((" ".join(stretches) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.int32)
    size = np.fromiter(map(len, stretches), dtype=np.int64, count=len(stretches)) + 1
    ends = np.cumsum(size)
    left = (np.repeat(ends, size) - np.arange(1, len(letters) + 1)).astype(np.int16)
    # Every character has an edge of its own, and one for each longer piece that begins there.
    at = np.flatnonzero(left)
    state = pieces.longer(np.zeros(len(at), np.int32), letters[at])
    weight, token, letter = pieces.weights[state], pieces.ids[state], letters[at]
    spelled = np.flatnonzero(weight == 0)
    weight[spelled] = math.exp(_TILT - 12)
    token[spelled] = np.where(letter[spelled] < 128, letter[spelled] + pieces.first_byte, -letter[spelled])
    count = (left > 0).astype(np.int8)
    found = [(at, np.zeros(len(at), np.int8), token, weight, at + 1)]
    length = 1
    while len(at := at[alive := np.flatnonzero(state)]):
        state = pieces.longer(state[alive], letters[at + length])
        length += 1
        whole = np.flatnonzero(pieces.ids[state] >= 0)
        begin, piece = at[whole], state[whole]
        found.append((begin, count[begin], pieces.ids[piece], pieces.weights[piece], begin + length))
        count[begin] += 1
    # Characters at the same distance from the end of their stretch are neighbours from here on.
    order = np.argsort(left, kind="stable")
    sizes = count[order].astype(np.int64)
    first = np.cumsum(sizes) - sizes
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    total = int(sizes.sum())
    tokens, weights, target = np.empty(total, np.int32), np.empty(total, np.float32), np.empty(total, np.int32)
    for begin, rank, token, weight, end in found:
        edge = first[place[begin]] + rank
        tokens[edge], weights[edge], target[edge] = token, weight, place[end]
    # Sums over all paths to the end, for all characters at the same distance from it at once.
    mass = np.ones(len(order))
    cuts = np.cumsum(np.bincount(left))
    share = np.empty(total, np.float32)
    for distance, (low, high) in enumerate(pairwise(cuts.tolist()), 1):
        a, b = int(first[low]), int(first[high - 1] + sizes[high - 1])
        part = weights[a:b] * mass[target[a:b]]
        mass[low:high] = np.add.reduceat(part, first[low:high] - a)
        share[a:b] = part / np.repeat(mass[low:high], sizes[low:high])
        if distance % _RESCALE == 0:  # only ratios between the sums that a piece can reach matter from here on
            near = place[order[low:high, None] + np.arange(pieces.longest)]
            mass[near] = np.ldexp(mass[near], -np.frexp(mass[low:high])[1][:, None])
    stops = len(stretches)  # the spaces, which have no edges, come first
    share, first, sizes = share.astype(np.float64), first[stops:], sizes[stops:]
    upto = np.cumsum(share)
    upto -= np.repeat(upto[first] - share[first], sizes)
    upto = (np.minimum(upto, 1 - 2.0**-53) * 2.0**64).astype(np.uint64)
    upto[first + sizes - 1] = (1 << 64) - 1  # the last edge takes what rounding leaves
    with np.errstate(divide="ignore"):
        log = np.log(share)
    following = np.where(target < stops, -1, first[target - stops]).astype(np.int32)
    start = first[place[ends - size] - stops].astype(np.int32)
    return Lattice(start, first.astype(np.int32), following, np.repeat(left[order[stops:]], sizes), tokens, upto, log)


class _Numbers(dict):
    """Numbers of words in the order of their first use; -1 for a word that has to be cut."""

    def __missing__(self, word: str) -> int:
        if len(word) >= _STRETCH:
            return -1
        self[word] = number = len(self)
        return number


class KnownStretches:
    """Lattices of the stretches seen so far; most words of a text stand in earlier ones too."""

    def __init__(self, pieces: Pieces):
        self._pieces, self._letters = pieces, 0
        self._numbers = _Numbers()  # by word; later parts of a cut word have a space in front
        self._room: dict[str, np.ndarray] = {}
        self.lattice: Lattice | None = None

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all texts' stretches in ``lattice``, and how many each text has.

        ``lattice`` gets the new ones; earlier places may change.
        """
        if self._letters > _KNOWN_LETTERS:
            self.__init__(self._pieces)
        known = self._numbers
        before = len(known)
        size = np.array([text.count(" ") + 1 if text else 0 for text in texts], dtype=np.int64)
        words = " ".join(filter(None, texts)).replace(SPACE, _LITERAL).split(" ") if size.any() else []
        found = np.fromiter(map(known.__getitem__, words), dtype=np.int32, count=len(words))
        long = np.flatnonzero(found < 0)
        if len(long):
            parts = [self._cut(words[k]) for k in long.tolist()]
            count = np.ones(len(words), dtype=np.int64)
            count[long] = [len(x) for x in parts]
            text = np.repeat(np.arange(len(texts)), size)
            size = np.bincount(text, weights=count, minlength=len(texts)).astype(np.int64)
            found = np.repeat(found, count)
            found[found < 0] = np.concatenate(parts)
        if len(known) > before:
            new = [word[1:] if word[:1] == " " else SPACE + word for word in islice(known, before, None)]
            self._letters += sum(map(len, new))
            self._append(build_lattice(new, self._pieces))
        return found, size

    def _cut(self, word: str) -> list[int]:
        """Numbers of a long word's parts; the first has a SPACE in front, which counts."""
        rest = range(_STRETCH - 1, len(word), _STRETCH)
        return [self._numbers[word[: _STRETCH - 1]], *(self._numbers.setdefault(" " + word[k : k + _STRETCH], len(self._numbers)) for k in rest)]

    def _append(self, new: Lattice) -> None:
        if self.lattice:
            edges = np.int32(len(self.lattice.log))
            new.start += edges
            new.first += edges
            new.following[new.following >= 0] += edges
        for field in fields(Lattice):
            values = getattr(new, field.name)
            used = len(getattr(self.lattice, field.name)) if self.lattice else 0
            room, size = self._room.get(field.name, values[:0]), used + len(values)
            if size > len(room):
                self._room[field.name] = np.empty(size + size // 2, dtype=values.dtype)
                self._room[field.name][:used] = room[:used]
            self._room[field.name][used:size] = values
            setattr(new, field.name, self._room[field.name][:size])
        self.lattice = new


def _noise(key: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Uniform numbers between 0 and 1 that depend on their arguments only."""
    bits = mix(key ^ mix(number.astype(np.uint64)))
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


#: Bits that tell apart the characters of a stretch, by their distance from its end.
_DISTANCE = mix((-np.arange(_STRETCH + 1)).astype(np.uint64))


def walk(lattice: Lattice, start: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path to the end of a stretch from each edge in ``start`` or one beside it; -1 is the end.

    Returns the edges of all paths one after another, and where each path begins.
    """
    active = np.flatnonzero(start >= 0)
    edge, key, steps = start[active], key[active], []
    count = np.zeros(len(start), dtype=np.int64)
    while len(active):
        draw = mix(key ^ _DISTANCE[lattice.left[edge]])
        more = np.flatnonzero(draw > lattice.upto[edge])
        draw = draw[more]
        while len(more):
            edge[more] += 1
            still = np.flatnonzero(draw > lattice.upto[edge[more]])
            more, draw = more[still], draw[still]
        steps.append((active, edge))
        count[active] = len(steps)
        edge = lattice.following[edge]
        on = np.flatnonzero(edge >= 0)
        active, edge, key = active[on], edge[on], key[on]
    first = np.concatenate([[0], np.cumsum(count)])
    edges = np.empty(first[-1], dtype=np.int32)
    for number, (who, edge) in enumerate(steps):
        edges[first[who] + number] = edge
    return edges, first


def _below(location: float, bound: float, draw: float) -> float:
    """A Gumbel value around ``location``, given that it is below ``bound``."""
    return location - math.log(math.exp(min(700.0, location - bound)) - math.log(draw))


class Search:
    """Best branches of one text's lattice that no sample has taken yet."""

    def __init__(self, lattice: Lattice, draws: list[float]):
        self._lattice, self._noise, self._draws = lattice, draws, 0
        self._heap: list[tuple[float, int, tuple]] = []
        self.paths: list[np.ndarray] = []
        self.value = -math.log(-math.log(self._draw()))

    def _draw(self) -> float:
        self._draws += 1
        return self._noise[self._draws - 1]

    def _push(self, mass: float, branch: tuple) -> None:
        if mass > 1e-300:
            heapq.heappush(self._heap, (-_below(math.log(mass), self.value, self._draw()), self._draws, branch))

    def add(self, path: np.ndarray, shared: int) -> None:
        """A new sample; its edges from place ``shared`` on have no other sample yet."""
        self.paths.append(path)
        size = shared + 64
        while True:  # further edges only while there is probability left
            logs = self._lattice.log[path[:size]]
            sums = logs.cumsum()
            if size >= len(path) or sums[-1] < -45:
                break
            size *= 4
        reached = np.ones(len(sums) + 1)
        np.exp(sums, out=reached[1:])
        mass = np.maximum(reached[:-1] - reached[1:], 0.0)
        mass[:shared] = 0
        self._push(float(mass.sum()), ("path", len(self.paths) - 1, mass, reached))

    def left(self) -> float:
        """Perturbed value of the best path that is no sample."""
        return -self._heap[0][0] if self._heap else -math.inf

    def branch(self) -> tuple[int, int, int] | None:
        """Take the best branch: a sample's number, the place where it is left, and the edge taken there."""
        if not self._heap:
            return None
        value, _, branch = heapq.heappop(self._heap)
        self.value = -value
        if branch[0] == "path":
            _, number, mass, every = branch
            place = int(mass.cumsum().searchsorted(self._draw() * mass.sum(), side="right"))
            place = min(place, int(mass.nonzero()[0][-1]))
            reached, mass = float(every[place]), mass.copy()
            mass[place] = 0
            self._push(float(mass.sum()), ("path", number, mass, every))
            taken = (int(self.paths[number][place]),)
        else:
            _, number, place, taken, reached = branch
        edge, others = self._other_edge(taken)
        self._push(reached * others, ("edge", number, place, (*taken, edge), reached))
        return number, place, edge

    def _other_edge(self, taken: tuple[int, ...]) -> tuple[int, float]:
        """Draw an edge beside the taken ones; also the probability of those still left."""
        first = int(self._lattice.first.searchsorted(np.int32(taken[0]), side="right")) - 1  # another type would copy the array
        low, *high = self._lattice.first[first : first + 2].tolist()
        logs = self._lattice.log[low : high[0] if high else None].tolist()
        left = {edge: math.exp(log) for edge, log in enumerate(logs, low) if edge not in taken and log > -math.inf}
        rest = self._draw() * sum(left.values())
        for edge, share in left.items():
            rest -= share
            if rest < 0:
                break
        del left[edge]
        return edge, sum(left.values())


def _spelled(tokens: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Ids of edges, with characters outside the vocabulary spelled in bytes."""
    if tokens.min(initial=0) >= 0:
        return tokens
    out: list[int] = []
    for token in tokens.tolist():
        if token >= 0:
            out.append(token)
        else:
            out.extend(byte + pieces.first_byte for byte in (SPACE if chr(-token) == _LITERAL else chr(-token)).encode())
    return np.array(out, dtype=np.int32)


def sample(
    texts: list[str], keys: np.ndarray, pieces: Pieces, k: int, known: KnownStretches | None = None
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of each text: ids, log-probability and chance of inclusion."""
    known = known or KnownStretches(pieces)
    stretch, size = known.numbers(texts)
    if not len(stretch):
        return [[(np.zeros(0, np.int32), 0.0, 1.0)] for _ in texts]
    lattice = known.lattice
    begin = np.concatenate([[0], np.cumsum(size)])
    number = np.arange(len(stretch)) - np.repeat(begin[:-1], size)
    noise = mix(np.repeat(keys, size) + mix(number.astype(np.uint64)))
    start = lattice.start[stretch]
    edges, first = walk(lattice, start, noise)
    searches, draws = [], _noise(keys[:, None], (1 << 40) + np.arange(6 * k + 2)).tolist()
    for text, (low, high) in enumerate(pairwise(first[begin].tolist())):
        searches.append(Search(lattice, draws[text]))
        searches[text].add(edges[low:high], 0)
    begin = begin.tolist()
    for turn in range(1, k):
        chosen = [(text, found) for text, search in enumerate(searches) if begin[text] < begin[text + 1] and (found := search.branch())]
        if not chosen:
            break
        # The stretch in which each text leaves its earlier sample is walked from there, all later ones from their start.
        heads, jobs, starts = [], [], []
        for text, (old, place, edge) in chosen:
            path = searches[text].paths[old][:place]
            within = begin[text] + int(np.count_nonzero(lattice.following[path] < 0))
            heads.append(np.append(path, np.int32(edge)))
            jobs.append(np.arange(within, begin[text + 1]))
            starts.append(start[within : begin[text + 1]].copy())
            starts[-1][0] = lattice.following[edge]
        job = np.concatenate(jobs)
        edges, first = walk(lattice, np.concatenate(starts), mix(noise[job] + np.uint64(turn)))
        cuts = first[np.cumsum([0, *map(len, jobs)])].tolist()
        for (text, (_, place, _)), head, (low, high) in zip(chosen, heads, pairwise(cuts), strict=True):
            searches[text].add(np.concatenate([head, edges[low:high]]), place + 1)
    every = np.concatenate([path for search in searches for path in search.paths])
    logs, tokens = lattice.log[every], lattice.token[every]
    out, low = [], 0
    for search in searches:
        left = search.left()
        rows = []
        for path in search.paths:
            high = low + len(path)
            log = float(logs[low:high].sum())
            chance = 1.0 if left == -math.inf else -math.expm1(-math.exp(min(700.0, log - left)))
            rows.append((_spelled(tokens[low:high], pieces), log, chance))
            low = high
        out.append(rows)
    return out


def decode(ids: list[int] | np.ndarray, pieces: Pieces) -> str:
    """The text that a segmentation stands for."""
    return b"".join(map(pieces.decoded.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _sample_rows(path: str, k: int, seed: int):
    """Function for mapInArrow: (id, text) to one row for each sampled segmentation."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        known = KnownStretches(pieces)
        for batch in batches:
            texts = as_array(batch.column(1))
            ids = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for first, last in blocks(texts, _TEXT_BYTES):
                found = sample(texts[first:last].to_pylist(), mix(ids[first:last] + mix(np.uint64([seed]))), pieces, k, known)
                flat = [row for text in found for row in text]
                count = [len(text) for text in found]
                ends = np.concatenate([[0], np.cumsum([len(row[0]) for row in flat])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:last].take(pa.array(np.repeat(np.arange(last - first), count))),
                        pa.array(np.concatenate([np.arange(1, n + 1) for n in count]).astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([row[0] for row in flat]))),
                        pa.array([row[1] for row in flat], pa.float64()),
                        pa.array([row[2] for row in flat], pa.float64()),
                    ],
                    ["doc_id", "sample", "ids", "log_prob", "inclusion"],
                )

    return rows


def sample_segmentations(documents: DataFrame, vocabulary: str, k: int = 4, seed: int = 1) -> DataFrame:
    """``k`` distinct segmentations of every whole text, seeded by ``doc_id``.

    Two kinds of segmentations are never drawn, and chances of inclusion leave them out: those
    with a piece across a cut, made every 256 characters in stretches without a space, and
    those with a piece of several spaces.

    ``vocabulary`` is the path of a SentencePiece model that every executor has.  Returns
    ``doc_id``, ``sample`` from 1, ``ids``, ``log_prob`` and ``inclusion`` (the chance that the
    segmentation is among the k).  A text with fewer segmentations has fewer rows; null
    and empty texts have one without ids.
    """
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].alias("text"))
    return texts.mapInArrow(
        _sample_rows(vocabulary, k, seed), "doc_id long, sample int, ids array<int>, log_prob double, inclusion double"
    )


def decode_segmentations(segmentations: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``sample`` and the ``text`` that each row's ``ids`` spell."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary)
        for batch in batches:
            spelled = [decode(ids.as_py() or [], pieces) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spelled, pa.string())], ["doc_id", "sample", "text"])

    columns = segmentations.select(F.col("doc_id").cast("long"), F.col("sample").cast("int"), "ids")
    return columns.mapInArrow(texts, "doc_id long, sample int, text string")
