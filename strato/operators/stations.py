"""Series of single stations: spells of steady pressure, and days that ran alike."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import SECONDS_PER_HOUR, utc_day
from strato.operators.timeseries import with_previous
from strato.plans.workspace import shared_folder

#: Observations after which spells that can no longer change are handed on.
SETTLE = 5_000
MEANS = ("m0", "m1", "m2")
#: Days are first matched among those whose means lie in one cell of so many degrees, at most about so many at once.
FIRST_SIDE, TILE = 2.0, 4_096
#: So many curves at most, or about, meet as many others in one task.
CROWD = 65_536
#: Curves compared at once with all others of a group.
STRIP = 64


class Segmentation:
    """The division of a growing series into spells of least cost, by pruned dynamic programming.

    The cost is the squared distance from each spell's mean, plus ``penalty`` for each spell.  A place where the last
    spell may have begun is given up as soon as it cannot be part of a best division any more, whatever follows.
    """

    def __init__(self, penalty: float):
        self.penalty = penalty
        self.values: list[float] = []
        self.times: list[int] = []
        self._offset = 0.0
        self._before = [0]
        # Per remaining beginning: its place, its best cost, and the sums of values and squares up to it.
        self._open = np.zeros((1, 4))
        self._sum = self._square = 0.0

    def add(self, time: int, value: float) -> None:
        if not self.values:
            self._offset = self._offset or value
        self.values.append(value)
        self.times.append(time)
        value -= self._offset
        self._sum += value
        self._square += value * value
        n = len(self.values)
        place, best, total, square = self._open.T
        cost = best + np.maximum(self._square - square - (self._sum - total) ** 2 / (n - place), 0)
        least = int(cost.argmin())
        now = cost[least] + self.penalty
        self._before.append(int(place[least]))
        self._open = np.vstack([self._open[cost <= now], [n, now, self._sum, self._square]])

    def _spells(self, end: int) -> list[tuple]:
        found = []
        while end:
            start = self._before[end]
            values = np.array(self.values[start:end])
            mean = float(values.mean())
            found.append((self.times[start], self.times[end - 1], end - start, mean, float(((values - mean) ** 2).sum()) + self.penalty))
            end = start
        return found[::-1]

    def settled(self) -> list[tuple]:
        """The spells that every way to go on has in common; they are forgotten here."""
        places = [int(p) for p in self._open[:, 0]]
        way, at = set(), places[-1]
        while at:
            way.add(at)
            at = self._before[at]
        common = places[-1]
        for at in places:
            while at and at not in way:
                at = self._before[at]
            common = min(common, at)
        found = self._spells(common)
        if common:
            gone = np.array(self.values[:common]) - self._offset
            base = [common, sum(s[4] for s in found), gone.sum(), (gone * gone).sum()]
            self._open = self._open - base
            self._sum, self._square = self._sum - base[2], self._square - base[3]
            self.values, self.times = self.values[common:], self.times[common:]
            self._before = [0] + [b - common for b in self._before[common + 1 :]]
        return found

    def rest(self) -> list[tuple]:
        return self._spells(len(self.values))


SPELL = "station_id long, spell_start long, spell_end long, observations long, pressure_avg_hpa double, cost double"


def _spells(batches: Iterator[pa.RecordBatch], penalty: float) -> Iterator[pa.RecordBatch]:
    """Spells of each station, from rows sorted by station and time; what is settled is not kept."""
    station, series, done = None, None, []
    for batch in batches:
        for now, time, value in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if now != station:
                done += [(station, *s) for s in series.rest()] if series else []
                station, series = now, Segmentation(penalty)
            series.add(time, value)
            if len(series.values) % SETTLE == 0:
                done += [(station, *s) for s in series.settled()]
        yield _batch(done)
        done = []
    yield _batch([(station, *s) for s in series.rest()] if series else [])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in SPELL.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int64()] * 4 + [pa.float64()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def station_change_points(record: DataFrame, penalty: float = 500) -> DataFrame:
    """Each station's pressure record cut into spells of steady level, the division of least cost.

    A series streams through one task in order of time, as each step needs the one before; only observations
    whose spell may still change are held.
    """
    shared_folder(record.sparkSession)
    rows = record.filter("pressure_hpa is not null").select("station_id", F.unix_micros("event_time").alias("t"), F.col("pressure_hpa").cast("double").alias("p"))
    ordered = rows.dropDuplicates(["station_id", "t"]).repartition("station_id").sortWithinPartitions("station_id", "t")
    spells = ordered.mapInArrow(lambda batches: _spells(batches, penalty), SPELL).checkpoint()
    total = spells.groupBy("station_id").agg(F.sum("cost").alias("total_cost"))
    time = lambda c: F.timestamp_micros(c).alias(c)
    return spells.join(total, "station_id").select("station_id", time("spell_start"), time("spell_end"), "observations", "pressure_avg_hpa", "total_cost")


def daily_curves(record: DataFrame) -> DataFrame:
    """``station_id``, ``day`` and a ``curve`` of 24 temperatures: the latest before the end of each hour.

    Values carry over from earlier days; days that begin before a station's first value have no curve.
    """
    hour = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86_400)) / SECONDS_PER_HOUR).cast("int")
    rows = record.filter(F.abs(F.col("temperature_c")) < float("inf")).withColumns({"day": utc_day("event_time"), "hour": hour})
    hours = rows.groupBy("station_id", "day", "hour").agg(F.max_by("temperature_c", "event_time").alias("t"))
    days = hours.groupBy("station_id", "day").agg(F.array_sort(F.collect_list(F.struct("hour", "t"))).alias("hours"))
    days = days.withColumns({"last": F.element_at("hours", -1)["t"], "year": F.year("day")})
    days = with_previous(days, ["station_id"], ["day"], "year", ["last"])
    latest = lambda h: F.try_element_at(F.filter("hours", lambda x: x["hour"] <= h), F.lit(-1))["t"]
    curve = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(latest(h), F.col("prev_last")))
    return days.select("station_id", "day", curve.alias("curve")).filter(~F.exists("curve", lambda t: t.isNull()))


def _difference(a: Column, b: Column) -> Column:
    """The root mean squared difference of two curves."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x) / 24)


def _best_earlier(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """For each curve of ``asked`` the most similar one of ``stored`` with an earlier day, if there is one."""
    matrix = lambda t: t["curve"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 24)
    day = lambda t: t["day"].cast(pa.int32()).to_numpy()
    stored = stored.take(np.argsort(day(stored), kind="stable"))
    x, y, days = matrix(asked), matrix(stored), day(asked)
    middle = y.mean(0) if len(y) else 0.0
    near_x, near_y = x - middle, y - middle
    squares = (near_y * near_y).sum(1)
    found, match, difference = [], [], []
    for now in np.unique(days):
        earlier = int(np.searchsorted(day(stored), now))
        rows = np.flatnonzero(days == now) if earlier else ()
        for strip in (rows[i : i + STRIP] for i in range(0, len(rows), STRIP)):
            apart = squares[:earlier] - 2 * (near_x[strip] @ near_y[:earlier].T)
            best = apart.argmin(1)
            exact = ((x[strip] - y[best]) ** 2).sum(1)
            # Rounding may confuse curves that are almost equal: these are compared one by one.
            for i in np.flatnonzero(~(exact > 1e-4)):
                each = ((y[:earlier] - x[strip[i]]) ** 2).sum(1)
                best[i], exact[i] = each.argmin(), each.min()
            found.append(strip)
            match.append(best)
            difference.append(np.sqrt(exact / 24))
    found, match = (np.concatenate([np.zeros(0, np.int64), *z]) for z in (found, match))
    own, other = asked.select(["station_id", "day"]).take(found), stored.select(["station_id", "day"]).take(match)
    columns = [*own.columns, pa.array(np.concatenate([np.zeros(0), *difference])), *other.columns]
    return pa.table(columns, ["station_id", "day", "difference", "match_station_id", "match_day"])


MATCH = "station_id long, day date, difference double, match_station_id long, match_day date"


def _first_matches(curves: DataFrame) -> DataFrame:
    """A similar earlier day for most curves: the best among up to about ``TILE`` curves that run at the same level."""
    cells = curves.select("station_id", "day", "curve", *[F.floor(F.col(m) / FIRST_SIDE).alias(m) for m in MEANS])
    parts = cells.groupBy(*MEANS).agg(F.ceil(F.count("*") / TILE).alias("parts"))
    dealt = cells.join(parts, list(MEANS)).withColumn("part", F.pmod(F.xxhash64("station_id", "day"), F.col("parts")))
    return dealt.groupBy(*MEANS, "part").applyInArrow(lambda t: _best_earlier(t, t), MATCH)


def _best_matches(asked: DataFrame, stored: DataFrame) -> DataFrame:
    """The best match of each curve of ``asked`` among all earlier ones of ``stored`` within its ``reach``."""
    # Cells are two to four times as wide as the reach, so a curve looks into one or two along each mean.
    level = F.greatest(F.ceil(F.log2(F.col("reach") + 1e-6)) + 1, F.lit(-10)).cast("int")
    asked = asked.select("station_id", "day", "curve", *MEANS, "reach", level.alias("level"))
    levels = [r.level for r in asked.select("level").distinct().collect()]
    at = lambda value: F.floor(value / F.pow(F.lit(2.0), F.col("level"))).cast("long")
    reach = F.col("reach") * (1 + 1e-9) + 1e-9
    for m in MEANS:
        asked = asked.withColumn(f"cell_{m}", F.explode(F.sequence(at(F.col(m) - reach), at(F.col(m) + reach))))
    key = ["level", *[f"cell_{m}" for m in MEANS]]
    asked = asked.select("station_id", "day", "curve", *key)
    stored = stored.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    stored = stored.select("station_id", "day", "curve", "level", *[at(F.col(m)).alias(f"cell_{m}") for m in MEANS])
    # Crowded cells are cut on both sides, and every two parts meet.
    count = lambda rows, name: rows.groupBy(*key).agg(F.ceil(F.count("*") / CROWD).alias(name))
    parts = count(asked, "asked_parts").join(count(stored, "stored_parts"), key).checkpoint()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("station_id", "day"), F.col(f"{own}_parts")).alias(own)
        return rows.join(parts, key).select(*rows.columns, part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other))

    left, right = (dealt(*x).groupBy(*key, "asked", "stored") for x in ((asked, "asked", "stored"), (stored, "stored", "asked")))
    return left.cogroup(right).applyInArrow(_best_earlier, MATCH)


def similar_station_days(record: DataFrame) -> DataFrame:
    """For every station's day, the most similar day of an earlier date at any station.

    The means of three parts of a day never differ by more than the curves do, so they place each curve in space.  A first
    match, the best of some curves at the same level, the station's own last day or else the earliest day of all,
    bounds how far away a better one can be, and only curves within that reach are compared.
    """
    shared_folder(record.sparkSession)
    parts = [F.aggregate(F.slice("curve", 8 * i + 1, 8), F.lit(0.0), lambda s, x: s + x) / 8 / math.sqrt(3) for i in range(3)]
    curves = daily_curves(record).withColumns(dict(zip(MEANS, parts, strict=True))).withColumn("year", F.year("day")).checkpoint()
    # Of equal curves the earliest serves all later days.
    stored = curves.groupBy("curve", *MEANS).agg(F.min(F.struct("day", "station_id")).alias("match")).select(F.col("curve").alias("curve"), *MEANS, "match.*")
    first = curves.agg(F.min(F.struct("day", "station_id", "curve"))).first()[0]
    own = with_previous(curves, ["station_id"], ["day"], "year", ["curve"])
    known = F.col("prev_curve")
    if first is not None:
        known = F.coalesce(known, F.when(F.col("day") > first["day"], F.lit(first["curve"])))
    near = _first_matches(curves).select("station_id", "day", "difference")
    asked = own.join(near, ["station_id", "day"], "left").withColumn("reach", F.least("difference", _difference(F.col("curve"), known)))
    asked = asked.select("station_id", "day", "curve", *MEANS, "reach").checkpoint()
    best = _best_matches(asked.filter("reach is not null"), stored).groupBy("station_id", "day")
    best = best.agg(F.min(F.struct("difference", "match_day", "match_station_id")).alias("best"))
    found = asked.select("station_id", "day").join(best, ["station_id", "day"], "left")
    return found.select(
        "station_id", "day", "best.match_station_id", "best.match_day", F.col("best")["difference"].alias("difference_c")
    )
