"""Alarms on producers that flood a topic, raised at the very record that goes too far."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor, StatefulProcessorHandle

from busline.functions.time import duration_us
from busline.session import result_folder
from busline.sources.topics import stream_topic, table_path
from busline.streaming import jobs


# Widths of rows in state, as multiples of the span looked back on: a day, an hour and a minute for a minute.
WIDTHS = (24 * 60, 60, 1)

# A row with more times is split into the next narrower ones.
FULL = 256


class RecentRecords(StatefulProcessor):
    """A producer's record times in one partition, sorted, in rows that cover a stretch of time each.

    A call to state costs as much as the work on many records, so the few times of a quiet producer share a
    wide row. A busy one has narrow rows: what is read and written for a record stays small for both.
    """

    def __init__(self, limit: int, span: int) -> None:
        self.limit, self.span = limit, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "offset long, recent long")
        self.times = handle.getMapState("times", "slot long", "times array<long>")
        self.wide = handle.getMapState("wide", "width long, number long", "times array<long>")

    def _in_state(self, place: tuple[int, int]) -> tuple[MapState, tuple]:
        """The map that holds a row, and the row's key there."""
        return (self.wide, place) if place[0] > 1 else (self.times, place[1:])

    def _place(self, rows: dict, widths: Sequence[int], at: int) -> tuple[int, int]:
        """Width and number of the row for a time: the widest that isn't split. Split rows hold None."""
        for width in widths:
            place = (width, at // (width * self.span))
            if place not in rows:
                held, name = self._in_state(place)
                stored = held.getValue(name)
                rows[place] = [] if stored is None else stored[0]
            if rows[place] is not None:
                break
        return place

    def _split(self, rows: dict, place: tuple[int, int]) -> set[tuple[int, int]]:
        """Moves a row's times into narrower rows, and returns those that now hold some."""
        width, number = place
        narrower = WIDTHS[WIDTHS.index(width) + 1]
        parts = width // narrower
        # State has no narrower rows here yet, so none of them needs to be read.
        rows.update({(narrower, part): [] for part in range(number * parts, (number + 1) * parts)})
        filled = set()
        for at in rows[place]:
            part = (narrower, at // (narrower * self.span))
            rows[part].append(at)
            filled.add(part)
        rows[place] = None
        return filled

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get()
        offset, before = last or (-1, 0)
        # A producer from a checkpoint without wide rows has all its times in narrow ones, and stays with them.
        widths = WIDTHS[-1:] if last and not self.wide.exists() else WIDTHS
        new = pd.concat(list(rows), ignore_index=True).sort_values("offset", kind="stable")
        held: dict[tuple[int, int], list[int] | None] = {}
        changed, alarms = set(), []
        for offset_, at in zip(new["offset"], new["at"]):
            if offset_ <= offset:
                continue  # A copy.
            start = at - self.span
            earlier, place = self._place(held, widths, start), self._place(held, widths, at)
            times = held[place]
            insort(times, at)
            changed.add(place)
            recent = bisect_right(times, at) - bisect_right(times, start)
            if earlier != place:
                recent += len(held[earlier]) - bisect_right(held[earlier], start)
            if len(times) > FULL and place[0] > 1:
                changed |= self._split(held, place)
            if recent >= self.limit > before:
                alarms.append((key[0], offset_, key[1], at, recent))
            offset, before = offset_, recent
        for place in changed:
            state, name = self._in_state(place)
            state.updateValue(name, (held[place],))
        self.last.update((offset, before))
        if alarms:
            yield pd.DataFrame(alarms, columns=["partition", "offset", "key", "at", "recent"])

    def close(self) -> None:
        pass


def flood_alarms(source: DataFrame, limit: int = 10, within: str = "1 minute") -> DataFrame:
    """The records with which a producer reaches `limit` records of a partition `within` a time.

    A record looks back from its own time, however late it is, so the time of every record is kept in
    state: 8 bytes each, on disk. No further alarm follows until the number has fallen below the limit.
    A partition's records must land in order of their offsets; what comes again counts as a copy. The
    session must use the RocksDB state store (`jobs.use_rocksdb`).
    """
    sent = source.where(F.col("key").isNotNull()).select("partition", "key", "offset", F.unix_micros("ts").alias("at"))
    alarms = sent.groupBy("partition", "key").transformWithStateInPandas(
        RecentRecords(limit, duration_us(within)), "partition int, offset long, key string, at long, recent long", "Append", "None"
    )
    return alarms.select("partition", "offset", "key", F.timestamp_micros("at").alias("ts"), "recent")


def message_flood_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the alarms as a job of their own over the landed messages, to their end."""
    jobs.use_rocksdb(spark)
    root = result_folder(spark, "flood-alarms")
    # The pattern makes Spark accept a topic that is a single file.
    alarms = flood_alarms(stream_topic(spark, f"{table_path(folder, 'messages')}*"))
    raised = jobs.record_updates(alarms, f"{root}/checkpoint", f"{root}/alarms", "append", spark.sparkContext.defaultParallelism)
    return raised.drop("batch_id")
