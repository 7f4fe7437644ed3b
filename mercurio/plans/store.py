"""Stored state of multi-load runs: versions made of files that are written once.

A version is a commit file that lists the folders it consists of. A load adds the folder of
what it changed and a commit that refers to the earlier folders too, so its cost follows the
change, not the table. Folders are never overwritten: readers of an older version are not
disturbed, an interrupted write leaves only a folder that no commit names, and a missed load
can be put in its place later.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F

from mercurio.operators import state as ST
from mercurio.sources.landing import publish_table, read_published
from mercurio.storage import child_names, commit_bytes, read_bytes

# Changed rows beside the full table, as a share of it, from which both are written anew.
COMPACT_SHARE = 0.25
# The share from which the next load writes the table anew while it merges. That takes a third of the
# room that a single reader needs to put the changed rows in their places.
MERGE_SHARE = 0.02


class StateStore:
    """Versioned Parquet tables under one folder, kept from run to run.

    Commit files are ``<root>/_commits/<name>/<version>.json``. They are read once, when the
    store is opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: dict[str, dict[int, dict]] = {}
        for name in child_names(spark, f"{self.root}/_commits"):
            folder = f"{self.root}/_commits/{name}"
            self._commits[name] = {int(f.removesuffix(".json")): json.loads(read_bytes(spark, f"{folder}/{f}"))
                                   for f in child_names(spark, folder) if f.endswith(".json")}
        self.versions = {name: max(found, default=0) for name, found in self._commits.items()}

    def path(self, name: str, version: int | None = None) -> str:
        v = self.versions.get(name, 0) if version is None else version
        return f"{self.root}/{name}/v={v:05d}"

    def commits(self, name: str) -> dict[int, dict]:
        """Every committed version: its ``load`` date, ``kind`` (full, delta, merged or compact), ``parent``
        version, ``parts`` (folders below the table's) and whether it is a ``refresh``. A version that took in several
        loads at once lists them as ``loads``, each with its ``mark`` and whether it was ``refused``."""
        return self._commits.get(name, {})

    def lacks(self, name: str, load, mark: str | None = None) -> bool:
        """Whether ``load`` is still to be processed: neither built into a version nor made
        obsolete by a later refresh, or its input's ``mark`` has changed since."""
        own = [found[str(load)] for found in map(_loads_of, self._ordered(name)) if str(load) in found]
        if own:
            return None not in (mark, own[-1].get("mark")) and own[-1]["mark"] != mark
        return not any(c["refresh"] and c["load"] is not None and c["load"] > str(load) for c in self.commits(name).values())

    def _ordered(self, name: str) -> list[dict]:
        return [c for _, c in sorted(self.commits(name).items())]

    def new_version(self, name: str) -> int:
        """A version number whose folder doesn't exist yet."""
        taken = [int(v.removeprefix("v=")) for v in child_names(self.spark, f"{self.root}/{name}") if v.startswith("v=")]
        return max([*taken, *self.commits(name)], default=0) + 1

    def commit(self, name: str, version: int, parts: list[str], load=None, kind: str = "full", refresh: bool = False, **more) -> None:
        """Make ``version`` the current one."""
        entry = {"load": None if load is None else str(load), "refresh": refresh, "kind": kind,
                 "parent": self.versions.get(name, 0), "parts": parts, **more}
        commit_bytes(self.spark, f"{self.root}/_commits/{name}/{version:05d}.json", json.dumps(entry).encode())
        self._commits.setdefault(name, {})[version] = entry
        self.versions[name] = version

    def holds(self, name: str) -> bool:
        """Whether the current version of ``name`` has any files; it has none before a load was accepted."""
        return bool(self.commits(name).get(self.versions.get(name, 0), {}).get("parts"))

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{name}/{p}" for p in parts])

    def read(self, name: str) -> DataFrame | None:
        """The current version of ``name``, if there is one. Of a key's rows the newest counts."""
        if not self.holds(name):
            return None
        entry = self.commits(name)[self.versions[name]]
        base = self.read_parts(name, entry["parts"] if "key" not in entry else entry["parts"][:1]).drop("_old", "_changed")
        if "key" not in entry or len(entry["parts"]) == 1:
            return base
        key, changed = entry["key"], self.read_parts(name, entry["parts"][1:]).drop("_old")
        if len(entry["parts"]) > 2:
            newest = Window.partitionBy(key).orderBy(F.desc("_version"))
            changed = changed.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        changed = changed.select(*base.columns)
        return base.join(changed.select(key), key, "left_anti").select(*base.columns).unionByName(changed)

    def write(self, df: DataFrame, name: str, load=None, refresh: bool = False, **more) -> DataFrame:
        """Write ``df`` as the whole next version of ``name`` and return it read back."""
        version, rows = self.new_version(name), Observation()
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(self.path(name, version))
        self.commit(name, version, [f"v={version:05d}"], load, refresh=refresh, rows=rows.get.get("rows", 0), changed=0, **more)
        return self.read(name)

    def merge(self, batch: DataFrame, name: str, key: str, load=None, mark: str | None = None,
              complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Upsert ``batch``, whose keys are unique, into the current version.

        Only rows that are new or differ from the stored ones are written, beside the rows
        they replace. Once those add up to a share of the table, the next version is whole again.

        A ``batch`` may lack columns that ``complete`` adds to rows (and keeps an ``_old`` column). Rows that are
        stored already keep them as they are, except where the batch says ``_again``.
        """
        state, whole_batch = self.read(name), batch if complete is None else complete(batch)
        if state is None:
            return self.write(whole_batch, name, load, key=key, mark=mark)
        ST.require_same_schema(state, whole_batch)
        parent, version, counts = self.commits(name)[self.versions[name]], self.new_version(name), Observation()
        whole = parent["changed"] > MERGE_SHARE * parent["rows"]
        rows = self.newest_rows(name, parent["parts"], batch, key, version, complete)
        rows = rows if whole else rows.where("_changed").drop("_changed").withColumn("_version", F.lit(version))
        rows.observe(counts, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(self.path(name, version))
        if whole:
            self.commit(name, version, [f"v={version:05d}"], load, "merged", key=key, rows=counts.get.get("rows", 0), changed=0, mark=mark)
            return self.read(name)
        changed = parent["changed"] + counts.get.get("rows", 0)
        self.commit(name, version, [*parent["parts"], f"v={version:05d}"], load, "delta", key=key, rows=parent["rows"], changed=changed, mark=mark)
        if changed > COMPACT_SHARE * parent["rows"]:
            self.compact(name)
        return self.read(name)

    def newest_rows(self, name: str, parts: list[str], batch: DataFrame, key: str, version: int,
                    complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Each key's row after ``batch``, whether the batch ``_changed`` it, and the stored row as ``_old`` if so.

        The table, its later changes and the batch are stacked, so that each moves to its key once.
        Columns that ``complete`` adds are looked up afterwards, for new and changed rows only.
        """
        given = [c for c in batch.columns if c != "_again"]
        columns = given if complete is None else complete(batch).columns
        again = F.lit(False) if complete is None else F.col("_again")
        stacked = batch.select(*given, F.lit(version).alias("_version"), again.alias("_again")).unionByName(
            self.read_parts(name, parts[:1]).select(*columns, F.lit(0).alias("_version"), F.lit(False).alias("_again")), allowMissingColumns=True)
        if len(parts) > 1:
            stacked = stacked.unionByName(self.read_parts(name, parts[1:]).select(*columns, "_version", F.lit(False).alias("_again")))
        # Moved first and made structs then: within the window alone, Spark would move both.
        moved = stacked.repartition(key).select(F.col(key).alias("_key"), "_version", "_again", F.struct(*columns).alias("_row"))
        newest = Window.partitionBy("_key").orderBy(F.desc("_version"))
        met = moved.select("*", F.row_number().over(newest).alias("_n"), F.lead("_row").over(newest).alias("_old")).where("_n = 1")
        fresh = F.col("_version") == version

        def differs(names: list[str]) -> Column:
            return ~F.struct(*[f"_row.{c}" for c in names]).eqNullSafe(F.when(F.col("_old").isNotNull(), F.struct(*[f"_old.{c}" for c in names])))

        if complete is None:
            met = met.withColumn("_changed", fresh & differs(columns))
            return met.select("_row.*", F.when(F.col("_changed"), F.col("_old")).alias("_old"), "_changed")
        open_rows = fresh & (F.col("_again") | differs(given))
        looked_up = complete(met.where(open_rows).select(*[f"_row.{c}" for c in given], "_old"))
        looked_up = looked_up.select(F.struct(*columns).alias("_row"), "_old").withColumn("_changed", differs(columns))
        settled = met.where(~open_rows).select(F.when(fresh, F.col("_old")).otherwise(F.col("_row")).alias("_row"),
                                               F.lit(None).cast(met.schema["_old"].dataType).alias("_old"), F.lit(False).alias("_changed"))
        return looked_up.unionByName(settled).select("_row.*", F.when(F.col("_changed"), F.col("_old")).alias("_old"), "_changed")

    def compact(self, name: str) -> None:
        """Write the current version as one folder; its rows stay the same."""
        entry, version, rows = self.commits(name)[self.versions[name]], self.new_version(name), Observation()
        self.read(name).observe(rows, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(self.path(name, version))
        self.commit(name, version, [f"v={version:05d}"], entry["load"], "compact", key=entry["key"],
                    rows=rows.get.get("rows", 0), changed=0, mark=entry.get("mark"))

    def pass_over(self, name: str, load, mark: str | None = None) -> None:
        """Note that ``load`` was refused: the state stays as it is until the load's input changes."""
        entry = self.commits(name).get(self.versions.get(name, 0), {"parts": [], "rows": 0, "changed": 0})
        same = {k: entry[k] for k in ("key", "rows", "changed") if k in entry}
        self.commit(name, self.new_version(name), entry["parts"], load, "compact", mark=mark, refused=True, **same)

    def rewind(self, name: str, load) -> DataFrame | None:
        """Go back to ``name`` as it was before ``load``; the next write continues from there.

        If ``load`` was taken in together with earlier ones, that is the state before all of them.
        """
        self.versions[name] = 0
        for version, c in sorted(self.commits(name).items(), reverse=True):
            if c["load"] is not None and min(_loads_of(c)) < str(load):
                self.versions[name] = version if c["load"] < str(load) else 0
                break
        return self.read(name)

    def last_load(self, name: str) -> str | None:
        """The newest load that the current version has taken in."""
        return self.commits(name).get(self.versions.get(name, 0), {}).get("load")

    def open_versions(self, name: str) -> DataFrame | None:
        """The rows of a type 2 history that are still open."""
        if not self.holds(name):
            return None
        entry = self.commits(name)[self.versions[name]]
        return self.read_parts(name, [p for p in entry["parts"] if p.endswith("=open")] or entry["parts"])

    def extend_history(self, rows: DataFrame, name: str, load, mark: str | None = None) -> DataFrame:
        """The next version of a type 2 history: ``rows`` are its open versions and those that ``load`` closed.

        Versions closed earlier stay in the files they were written to.
        """
        parent, version = self.commits(name).get(self.versions.get(name, 0)), self.new_version(name)
        rows.withColumn("_state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed")).write.partitionBy("_state").parquet(
            self.path(name, version))
        kept = [p for p in parent["parts"] if p.endswith("=closed")] if parent else []
        new = [f"v={version:05d}/{f}" for f in child_names(self.spark, self.path(name, version)) if f.startswith("_state=")]
        if not kept + new:  # no customer ever
            return self.write(rows, name, load, mark=mark)
        self.commit(name, version, kept + new, load, mark=mark)
        return self.read(name)

    def refused(self) -> list[tuple[str, str]]:
        """The loads that are passed over at present, by table."""
        newest = {(name, load): own.get("refused", False) for name in self._commits for c in self._ordered(name)
                  for load, own in _loads_of(c).items()}
        return sorted(key for key, refused in newest.items() if refused)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a published table; readers see the old one until the new one is complete."""
        return publish_table(self.spark, df, f"{self.root}/published/{name}")

    def published(self, name: str) -> DataFrame:
        return read_published(self.spark, f"{self.root}/published/{name}")


def _loads_of(commit: dict) -> dict:
    """The loads that a version took in, each with its mark."""
    return commit.get("loads") or {commit["load"]: commit}
