"""Repeated products of a sparse matrix with dense vectors, when neither its rows nor its columns fit one machine.

k-means, subspace iteration and alternating least squares all keep a short vector per row and per column, and
multiply them back and forth through the matrix. Joining vectors to cells would move one vector per cell. Here both
axes are hashed into blocks, and a vector crosses the network once per block that needs it: that is a *link*.

Each cell is stored with whichever of its row and column has fewer cells (degree-based hashing; Xie et al. 2014). A
hot movie's cells thus lie with its users, a hot user's with their movies, and no id keeps more cells than the square
root of their total number. Only the sizes of the longest ids matter for that, so placing the cells takes no shuffle.

A *state* is a DataFrame of named NumPy arrays per block. One step on one axis is one ``cogroup``: a kernel reads the
arrays of its block and returns new ones, of which ``links`` is sent on to the blocks of the other axis. Given
several kernels, a step runs each in its own *lane* of the state, so that independent runs share the shuffles.

Links that are mostly zero can be sent as ``changes`` instead, of which only the other numbers travel. Arrays that many
later steps will read go into a ``Ledger``, which keeps them with their block.
"""

from __future__ import annotations

import copy
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.matrix.arrays import (
    collect_sums,
    repartition_by_index,
    repartition_by_slot,
    pack,
    paired_dots,
    release_memory,
    sparse_product,
    unpack,
)
from ratinglab.matrix.sparse import Axis, SparseMatrix
from ratinglab.session import concurrently
from ratinglab.sources.schemas import column_types
from ratinglab.sources.scratch import discard, materialize_and_observe, release_shuffles

LINKS = "links"
CHANGES = "changes"

# ``part`` is the sending block. ``data`` is a packed array, or bare vectors whose NumPy type ``form`` gives.
_STATE_SCHEMA = (
    "block int, lane int, name string, part int, piece int, form string, data binary"
)
_ARROW_TYPES = {"int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_STATE_FIELDS = pa.schema(
    {name: _ARROW_TYPES[kind] for name, kind in column_types(_STATE_SCHEMA).items()}
)
_PIECE_BYTES = 4 << 20
# A change: its place among the numbers of the links between two blocks, and its value.
_CHANGE = np.dtype([("place", "<i4"), ("value", "<f8")])
# Among more blocks than this, any two share so few links that packing them pair by pair would cost more than it saves.
_MOST_BLOCKS_FOR_PACKING = 256
_VECTOR_BYTES_PER_BLOCK = 640 << 20
_FEWEST_CELLS_PER_BLOCK = 50_000
_MOST_CELLS_PER_BLOCK = 4_000_000
_FEWEST_SIZED_IDS = 16_384

Arrays = Mapping[str, np.ndarray]


class SparseLinks(NamedTuple):
    """Links of some ``width``, given by the ascending flat ``places`` and the ``values`` of their non-zero numbers."""

    places: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, links: np.ndarray | SparseLinks) -> SparseLinks:
        """Links in this form, whichever they have."""
        if isinstance(links, cls):
            return links
        places = np.flatnonzero(links != 0)
        return cls(places, links.ravel()[places], links.shape[1])


class Block:
    """What a kernel sees: the sorted ``ids`` of one block, its share of the matrix and, by name, its state."""

    def __init__(self, layout: pa.Table):
        self.number = layout["block"][0].as_py()
        self.ids = _read_array(layout, "ids")
        self._layout = layout
        self._state = layout.slice(0, 0)
        self._lane = 0
        # An entry ties one of the ids to a link: either as a cell stored here, or to cells stored in another block.
        self._entry_ids = _read_array(layout, "entry_ids")
        self._entry_links = _read_array(layout, "entry_links")
        self._weights = _read_array(layout, "weights")
        self._n_links = int(self._entry_links[-1]) + 1
        self._peers, self._first_links = np.unique(
            _read_array(layout, "link_peers"), return_index=True
        )

    def in_lane(self, lane: int, state: pa.Table) -> Block:
        """The same block with one lane of a state."""
        block = copy.copy(self)
        block._lane, block._state = lane, state.filter(pc.equal(state["lane"], lane))
        return block

    def __getitem__(self, name: str) -> np.ndarray:
        array = _read_array(self._state, name)
        return (
            array.reshape(self._n_links, array.size // self._n_links)
            if name == LINKS
            else array
        )

    def held(self, name: str) -> np.ndarray:
        """An array from the ledger, whichever lane put it there."""
        return _read_array(self._layout, name)

    def changes(self, width: int) -> np.ndarray:
        """The links that all of this lane's changes add up to, those in the ledger included."""
        both = pa.concat_tables([self._layout, self._state], promote_options="default")
        records = both.filter(
            pc.and_(pc.equal(both["name"], CHANGES), pc.equal(both["lane"], self._lane))
        )
        records = records.sort_by("piece")
        data = records["data"].combine_chunks()
        sent = np.frombuffer(
            data.buffers()[2][: data.total_values_length] if len(data) else b"", _CHANGE
        )
        firsts = self._first_links[
            np.searchsorted(self._peers, records["part"].to_numpy())
        ]
        places = sent["place"] + np.repeat(
            firsts * width, pc.binary_length(data).to_numpy() // _CHANGE.itemsize
        )
        sums = np.bincount(places, sent["value"], self._n_links * width)
        return sums.astype(np.float64, copy=False).reshape(-1, width)

    def scatter(self, vectors: np.ndarray, ones: bool = False) -> np.ndarray:
        """Turn one vector per id into links. With ``ones``, every listed cell counts as 1."""
        weights = np.ones_like(self._weights) if ones else self._weights
        return sparse_product(
            self._entry_links, self._entry_ids, weights, vectors, self._n_links
        )

    def scatter_to(self, peers: range, vectors: np.ndarray) -> np.ndarray:
        """Like ``scatter``, but fill only the links to a run of the other axis's blocks."""
        links = np.append(self._first_links, self._n_links)[
            np.searchsorted(self._peers, [peers.start, peers.stop])
        ]
        own = slice(*np.searchsorted(self._entry_links, links))
        return sparse_product(
            self._entry_links[own],
            self._entry_ids[own],
            self._weights[own],
            vectors,
            self._n_links,
        )

    def scatter_moves(
        self, old: np.ndarray, new: np.ndarray, width: int
    ) -> SparseLinks:
        """``scatter`` for vectors with 1 at each id's new place and -1 at its old one; a negative place is none.

        Only the cells of ids that moved are touched, so the cost does not depend on the width.
        """
        moved = np.flatnonzero((old != new)[self._entry_ids])
        targets = []
        weights = []
        for places in (new, old):
            used = moved[places[self._entry_ids[moved]] >= 0]
            targets.append(
                self._entry_links[used].astype(np.int64) * width
                + places[self._entry_ids[used]]
            )
            weights.append(self._weights[used])
        places, numbers = np.unique(np.concatenate(targets), return_inverse=True)
        come, gone = (
            np.bincount(*own, len(places))
            for own in zip(np.split(numbers, [len(targets[0])]), weights)
        )
        return SparseLinks(places[come != gone], (come - gone)[come != gone], width)

    def reached_places(self, places: np.ndarray, width: int) -> np.ndarray:
        """By link and place, given one place per id: whether the link is tied to an id with that place."""
        reached = np.zeros((self._n_links, width), bool)
        reached[self._entry_links, places[self._entry_ids]] = True
        return reached

    def gather(self, links: np.ndarray, ones: bool = False) -> np.ndarray:
        """Turn received links into, per id, the sum of cell times the other axis's vector over all its cells."""
        weights = np.ones_like(self._weights) if ones else self._weights
        return sparse_product(
            self._entry_ids, self._entry_links, weights, links, len(self.ids)
        )

    def gather_for(self, chosen: np.ndarray, links: np.ndarray) -> np.ndarray:
        """The rows of ``gather`` that a mask over the ids chooses; the cells of the others are not touched."""
        used = np.flatnonzero(chosen[self._entry_ids])
        targets = (np.cumsum(chosen) - 1)[self._entry_ids[used]]
        return sparse_product(
            targets,
            self._entry_links[used],
            self._weights[used],
            links,
            np.count_nonzero(chosen),
        )

    def lend(self, vectors: np.ndarray) -> np.ndarray:
        """Like ``scatter``, but fill only the links that ``cell_dots`` reads on the other axis."""
        remote = ~_read_array(self._layout, "is_cell")
        links = np.zeros((self._n_links, vectors.shape[1]), vectors.dtype)
        links[self._entry_links[remote]] = vectors[self._entry_ids[remote]]
        return links

    def cell_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """For the cells stored here: the id on this axis, and that on the other."""
        is_cell = _read_array(self._layout, "is_cell")
        return (
            self.ids[self._entry_ids[is_cell]],
            _read_array(self._layout, "link_ids")[self._entry_links[is_cell]],
        )

    def cell_dots(self, vectors: np.ndarray, links: np.ndarray) -> np.ndarray:
        """For the cells stored here: the dot product of the vectors of their two ids."""
        is_cell = _read_array(self._layout, "is_cell")
        return paired_dots(
            vectors, self._entry_ids[is_cell], links, self._entry_links[is_cell]
        )

    def records(self, lane: int, arrays: Arrays, pack_links: bool) -> pa.Table:
        """State rows for the arrays: the links addressed to their blocks on the other axis, the rest to this one."""
        addressed = [
            (self.number, name, array)
            for name, array in arrays.items()
            if name not in (LINKS, CHANGES)
        ]
        tables = []
        peers = self._peers
        firsts = self._first_links
        if LINKS in arrays and pack_links:
            addressed += [
                (peer, LINKS, part)
                for peer, part in zip(peers, np.split(arrays[LINKS], firsts[1:]))
            ]
        elif LINKS in arrays:
            tables.append(
                _to_raw_records(self.number, lane, LINKS, peers, firsts, arrays[LINKS])
            )
        if CHANGES in arrays:
            places, values, width = SparseLinks.of(arrays[CHANGES])
            starts = firsts * width
            openings = np.searchsorted(places, starts)
            counts = np.diff(openings, append=len(places))
            changes = np.rec.fromarrays(
                [places - np.repeat(starts, counts), values], _CHANGE
            )
            tables.append(
                _to_raw_records(
                    self.number,
                    lane,
                    CHANGES,
                    peers[counts > 0],
                    openings[counts > 0],
                    changes,
                )
            )
        return pa.concat_tables(
            [*tables, _to_state_records(self.number, lane, addressed)]
        )


@dataclass(frozen=True)
class BlockedAxis:
    """The blocks of the rows, or of the columns. The ``layout`` is partitioned by the slots of the blocks."""

    layout: DataFrame
    n_blocks: int

    def start(
        self, table: DataFrame, *kernels: Callable[[Block, Arrays], Arrays]
    ) -> DataFrame:
        """Make a first state from a table with one row per ``id``, whose columns a kernel gets in id order."""
        pack_links = self.n_blocks <= _MOST_BLOCKS_FOR_PACKING

        def run(layout: pa.Table, rows: pa.Table) -> pa.Table:
            block, rows = Block(layout), rows.sort_by("id")
            columns = {name: rows[name].to_numpy() for name in rows.column_names}
            states = (kernel(block, columns) for kernel in kernels)
            return pa.concat_tables(
                block.records(lane, arrays, pack_links)
                for lane, arrays in enumerate(states)
            )

        return self._apply(
            table.withColumn("block", F.expr(_block_id_sql("id", self.n_blocks))),
            run,
            _STATE_SCHEMA,
        )

    def step(self, state: DataFrame, *kernels: Callable[[Block], Arrays]) -> DataFrame:
        """The next state. What was sent is used up; the rest lives on unless it is returned anew."""
        pack_links = self.n_blocks <= _MOST_BLOCKS_FOR_PACKING

        def run(layout: pa.Table, received: pa.Table) -> pa.Table:
            if not layout.num_rows:
                return received
            tables, block = [], Block(layout)
            for lane, kernel in enumerate(kernels):
                arrays = kernel(block.in_lane(lane, received))
                kept = received.filter(
                    (pc.field("lane") == lane)
                    & ~pc.field("name").isin([LINKS, CHANGES, *arrays])
                )
                tables += [
                    kept.cast(_STATE_FIELDS),
                    block.records(lane, arrays, pack_links),
                ]
            return pa.concat_tables(tables)

        return self._apply(state, run, _STATE_SCHEMA)

    def finish(
        self, state: DataFrame, schema: str, *kernels: Callable[[Block], Mapping]
    ) -> DataFrame:
        """Turn a state into an ordinary table, whose columns the kernels return."""

        def run(layout: pa.Table, received: pa.Table) -> pa.Table:
            if not layout.num_rows:
                return pa.table({})
            block = Block(layout)
            reports = (
                kernel(block.in_lane(lane, received))
                for lane, kernel in enumerate(kernels)
            )
            return pa.concat_tables(map(pa.table, reports))

        return self._apply(state, run, schema)

    def part(self, blocks: range) -> BlockedAxis:
        """A run of the blocks, to be given only the state that is ``within`` them."""
        return BlockedAxis(filter_blocks(self.layout, blocks), self.n_blocks)

    def totals(self, state: DataFrame, *names: str) -> dict[str, np.ndarray]:
        """The sums over all blocks of some small arrays of a checkpointed state, stacked by lane."""
        sums = collect_sums(
            select_arrays(state, *names), ["name", "lane", "piece"], self.n_blocks
        )
        pieces = defaultdict(lambda: defaultdict(list))
        for name, lane, piece in sorted(sums):
            pieces[name][lane].append(sums[name, lane, piece])
        return {
            name: np.stack([np.concatenate(lane) for lane in lanes.values()])
            for name, lanes in pieces.items()
        }

    def _apply(
        self,
        other: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def run(layout: pa.Table, received: pa.Table) -> pa.Table:
            result = function(
                layout.drop_columns("slot"), received.drop_columns("slot")
            )
            release_memory()
            return result

        received = repartition_by_slot(other, "block", self.n_blocks)
        return (
            self.layout.groupBy("slot")
            .cogroup(received.groupBy("slot"))
            .applyInArrow(run, schema)
        )


@dataclass(frozen=True)
class _CachedState:
    """A ``cached`` table, the ``records`` of it that the blocks see, and the checkpointed ``state`` behind it."""

    cached: DataFrame
    records: DataFrame
    state: DataFrame


class StateStore:
    """Arrays that pile up beside the blocks of an axis during an iteration, to be read in place by all later steps.

    Each page is shuffled once and then cached. The ledger keeps the checkpoint that a page came from, so that a lost
    executor's share can be read again, and removes it with the page or on leaving its ``with`` block.
    """

    def __init__(self, axis: BlockedAxis):
        self._plain = axis
        self._pages: list[_CachedState] = []

    def __enter__(self) -> StateStore:
        return self

    def __exit__(self, *_) -> None:
        self.truncate(0)

    def __len__(self) -> int:
        return len(self._pages)

    @property
    def axis(self) -> BlockedAxis:
        """The axis, whose blocks now also hold the pages."""
        layout = reduce(
            DataFrame.union, (page.records for page in self._pages), self._plain.layout
        )
        return BlockedAxis(layout, self._plain.n_blocks)

    def add(self, state: DataFrame, *names: str) -> None:
        """Make a page of some arrays of a checkpointed state."""
        cached = self._page(select_arrays(state, *names))
        self._pages.append(_CachedState(cached, cached, state))

    def add_changes(
        self, state: DataFrame, derived: DataFrame, *totals: str
    ) -> dict[str, np.ndarray]:
        """Make a page of the changes in a step that is ``derived`` from a checkpointed state, and sum its ``totals``.

        Changes that have been copied to all their links can be many times the size of that state. They are only
        cached, and derived again if they are lost.
        """
        cached = self._page(derived)
        self._pages.append(_CachedState(cached, select_arrays(cached, CHANGES), state))
        sums = self._plain.totals(cached, *totals)
        release_shuffles(cached)
        return sums

    def settle(self) -> None:
        """Drop the shuffle files behind the last page, once a step has read all of it into the cache."""
        if self._pages:
            release_shuffles(self._pages[-1].cached)

    def truncate(self, n_pages: int) -> None:
        """Remove all but the first pages."""
        self._pages, removed = self._pages[:n_pages], self._pages[n_pages:]
        for page in removed:
            page.cached.unpersist()
        discard(
            *{page.state for page in removed} - {page.state for page in self._pages}
        )

    def _page(self, records: DataFrame) -> DataFrame:
        # Numbering the pieces by page makes a repeated task add up the changes in the same order.
        numbered = records.withColumn("piece", F.col("piece") + len(self._pages))
        return repartition_by_slot(numbered, "block", self._plain.n_blocks).persist()


@dataclass(frozen=True)
class BlockedMatrix:
    """A sparse matrix laid out in blocks along both axes, with ``n_links`` between them, in one ``stored`` table."""

    matrix: SparseMatrix
    rows: BlockedAxis
    columns: BlockedAxis
    n_links: int
    stored: DataFrame

    @classmethod
    def build(
        cls, matrix: SparseMatrix, vector_bytes: int, n_blocks: int | None = None
    ) -> BlockedMatrix:
        """Lay the matrix out in at least ``n_blocks`` blocks, each fitting a task with vectors of the given size."""
        placed, n_blocks = _assign_cell_owners(matrix), n_blocks or _blocks_for_cells(
            matrix
        )
        n_ids = matrix.rows.size + matrix.columns.size
        capacity = _VECTOR_BYTES_PER_BLOCK // vector_bytes
        if n_ids > capacity:
            n_blocks = _blocks_for_vectors(placed, n_ids, capacity, n_blocks)

        def lay_out(group: pa.Table) -> pa.Table:
            records = _layout_records(group)
            release_memory()
            far_ends = pc.sum(pc.not_equal(group["with_row"], group["on_rows"])).as_py()
            records = records.append_column(
                "n_links", pa.array(np.pad([far_ends], (0, records.num_rows - 1)))
            )
            return records.append_column(
                "on_rows", pa.repeat(group["on_rows"][0], records.num_rows)
            )

        grouped = _build_link_entries(placed, n_blocks).groupBy("task")
        laid_out = grouped.applyInArrow(
            lay_out, f"{_STATE_SCHEMA}, n_links bigint, on_rows boolean"
        )
        layout, (n_links,) = materialize_and_observe(laid_out, F.sum("n_links"))
        sides = (
            layout.where(side).drop("n_links", "on_rows")
            for side in ("on_rows", "!on_rows")
        )
        layouts = (
            repartition_by_slot(side, "block", n_blocks).sortWithinPartitions("slot")
            for side in sides
        )
        return cls(
            matrix,
            *(BlockedAxis(side, n_blocks) for side in layouts),
            n_links or 0,
            layout,
        )

    @contextmanager
    def kept_in_place(self) -> Iterator[None]:
        """Within the block, the layouts stay in their partitions, so that a step moves only its state.

        They are cached over their stored table, from which the partitions of a lost executor are read again.
        """
        layouts = [axis.layout.persist() for axis in (self.rows, self.columns)]
        try:
            concurrently(
                self.matrix.cells.sparkSession, *(layout.count for layout in layouts)
            )
            for layout in layouts:
                release_shuffles(layout)
            yield
        finally:
            for layout in layouts:
                layout.unpersist()

    @contextmanager
    def used_up(self) -> Iterator[None]:
        """``kept_in_place`` for the last time: on leaving the block, the stored layout is removed too."""
        with self.kept_in_place():
            yield
        discard(self.stored)

    def transposed(self) -> BlockedMatrix:
        """The same blocks with rows and columns swapped. Nothing is computed."""
        return BlockedMatrix(
            self.matrix.transposed(), self.columns, self.rows, self.n_links, self.stored
        )


def select_arrays(state: DataFrame, *names: str) -> DataFrame:
    """Some arrays of a state."""
    return state.where(F.col("name").isin(*names))


def filter_blocks(state: DataFrame, blocks: range) -> DataFrame:
    """What a state holds for a run of the blocks."""
    return state.where(F.col("block").between(blocks.start, blocks.stop - 1))


def _block_id_sql(id_column: str, n_blocks: int) -> str:
    return f"int(pmod(xxhash64({id_column}), {n_blocks}))"


def _assign_cell_owners(matrix: SparseMatrix) -> DataFrame:
    """Give each cell its ``home``, the id that stores it, and its other id as ``link_id``."""
    n_sized = max(math.isqrt(matrix.n_cells) + 1, _FEWEST_SIZED_IDS)

    def with_sizes(cells: DataFrame, axis: Axis, key: str) -> DataFrame:
        """All but the longest ids count as being of average size."""
        longest = (
            axis.summary.select("id", "n_cells")
            .orderBy(F.desc("n_cells"), "id")
            .limit(n_sized)
        )
        joined = cells.join(F.broadcast(longest.toDF(key, f"{key}_cells")), key, "left")
        return joined.fillna(matrix.n_cells // max(axis.size, 1), f"{key}_cells")

    sized = with_sizes(
        with_sizes(matrix.cells, matrix.rows, "row"), matrix.columns, "col"
    )
    return sized.selectExpr("*", "row_cells <= col_cells AS with_row").selectExpr(
        "with_row",
        "if(with_row, row, col) AS home",
        "if(with_row, col, row) AS link_id",
        "value",
    )


def _blocks_for_cells(matrix: SparseMatrix) -> int:
    """Enough blocks to hold the cells and, unless there are very few, to use every core."""
    cores = matrix.cells.sparkSession.sparkContext.defaultParallelism
    busy = min(cores, matrix.n_cells // _FEWEST_CELLS_PER_BLOCK)
    return max(math.ceil(matrix.n_cells / _MOST_CELLS_PER_BLOCK), busy, 2)


def _blocks_for_vectors(
    placed: DataFrame, n_ids: int, capacity: int, n_blocks: int
) -> int:
    """Double the blocks until each has at most ``capacity`` ids and links. More blocks mean more links in all."""
    per_id = placed.groupBy("with_row", "link_id").agg(
        F.expr("pow(2, ceil(log2(count(*)))) AS cells_elsewhere")
    )
    histogram = per_id.groupBy("cells_elsewhere").count().collect()
    while (
        n_ids + sum(ids * min(cells, n_blocks) for cells, ids in histogram)
        > capacity * n_blocks
    ):
        n_blocks *= 2
    return n_blocks


def _build_link_entries(placed: DataFrame, n_blocks: int) -> DataFrame:
    """Both ends of every link: the cells in the block that stores them, and one entry in the linked id's block.

    They are partitioned by ``task``, a block of one axis. Whatever follows from that and the ids does not travel.
    """
    home = _block_id_sql("home", n_blocks)
    away = _block_id_sql("link_id", n_blocks)
    here = f"{home} + if(with_row, 0, {n_blocks})"
    there = f"{away} + if(with_row, {n_blocks}, 0)"
    cells = placed.selectExpr(
        f"{here} AS task", "link_id", "home", "value", "true AS is_cell"
    )
    links = placed.selectExpr("with_row", "link_id", f"{home} AS peer").distinct()
    entries = repartition_by_index(
        cells.union(links.selectExpr(there, "link_id", "peer", "1D", "false")),
        "task",
        2 * n_blocks,
    )
    return entries.selectExpr(
        "task",
        f"task < {n_blocks} AS on_rows",
        f"task % {n_blocks} AS block",
        "if(is_cell, home, link_id) AS id",
        f"if(is_cell, {away}, int(home)) AS peer",
        f"is_cell = (task < {n_blocks}) AS with_row",
        "link_id",
        "value",
    )


def _layout_records(entries: pa.Table) -> pa.Table:
    """Number a block's ids and links. Both ends sort the links between two blocks alike, so no ids need travel."""
    order = pc.sort_indices(
        entries, [(name, "ascending") for name in ("peer", "with_row", "link_id", "id")]
    )
    block = entries["block"][0].as_py()

    def column(name: str) -> np.ndarray:
        return entries[name].to_numpy()[order.to_numpy()]

    def of_links() -> Arrays:
        peers, with_row, link_ids = map(column, ("peer", "with_row", "link_id"))
        opens_link = np.ones(len(peers), bool)
        opens_link[1:] = (
            (peers[1:] != peers[:-1])
            | (with_row[1:] != with_row[:-1])
            | (link_ids[1:] != link_ids[:-1])
        )
        return {
            "entry_links": np.cumsum(opens_link, dtype=np.int32) - 1,
            "is_cell": with_row == entries["on_rows"][0].as_py(),
            "link_peers": peers[opens_link],
            "link_ids": link_ids[opens_link],
        }

    def of_ids() -> Arrays:
        ids = pc.unique(entries["id"]).sort()
        return {
            "ids": ids.to_numpy(),
            "entry_ids": pc.index_in(entries["id"], ids).take(order).to_numpy(),
        }

    def packed(arrays: Arrays) -> pa.Table:
        return _to_state_records(
            block, 0, [(block, name, array) for name, array in arrays.items()]
        )

    # A few columns at a time, since a sorted copy of all entries would double the task's memory.
    return pa.concat_tables(
        [packed(of_links()), packed(of_ids()), packed({"weights": column("value")})]
    )


def _to_state_records(
    sender: int, lane: int, addressed: list[tuple[int, str, np.ndarray]]
) -> pa.Table:
    rows = [
        {
            "block": int(block),
            "lane": lane,
            "name": name,
            "part": sender,
            "piece": number,
            "data": pack(piece),
        }
        for block, name, array in addressed
        for number, piece in enumerate(
            np.array_split(array, 1 + array.nbytes // _PIECE_BYTES)
        )
    ]
    return pa.Table.from_pylist(rows, _STATE_FIELDS)


def _to_raw_records(
    sender: int,
    lane: int,
    name: str,
    peers: np.ndarray,
    firsts: np.ndarray,
    rows: np.ndarray,
) -> pa.Table:
    """One record per peer, each a slice of the same buffer, without a Python step per record."""
    offsets = (
        np.append(firsts, len(rows)) * math.prod(rows.shape[1:]) * rows.itemsize
    ).astype(np.int32)
    data = pa.Array.from_buffers(
        pa.binary(),
        len(peers),
        [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())],
    )
    labels = (
        pa.repeat(label, len(peers))
        for label in (lane, name, sender, 0, rows.dtype.str)
    )
    return pa.table([peers, *labels, data], _STATE_FIELDS.names).cast(_STATE_FIELDS)


def _read_array(records: pa.Table, name: str) -> np.ndarray:
    """The array of that name, put together in the order of its senders; bare vectors come back flat."""
    positions = np.flatnonzero(pc.equal(records["name"], name))
    positions = positions[
        np.lexsort([records[key].to_numpy()[positions] for key in ("piece", "part")])
    ]
    form = records["form"][positions[0]].as_py()
    if form is None:
        return np.concatenate(
            [unpack(records["data"][position].as_buffer()) for position in positions]
        )
    data = records["data"].take(positions).combine_chunks()
    return np.frombuffer(data.buffers()[2][: data.total_values_length], form)
