"""Alerts on pairs of actions by rules that change while actions arrive.

Each user's actions are kept in state, so the previous action is known across
micro-batches, and a late action corrects the pairs around it.  Users are dealt
over a fixed number of slots, so one call of Python serves many.  Pairs and
rules are stored as they arrive.  A micro-batch judges its own pairs by all
rules known so far; a new rule also judges again the earlier pairs from its
start on, so the order of arrival never matters.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.plans.joins import BROADCAST_ROW_LIMIT, rules_in_force
from eventide.session import run_folder
from eventide.streaming.sources import slot, stream_table
from eventide.streaming.stateful import processed, start

PAIR_SCHEMA = "user_id string, seq long, ts long, action1 string, action2 string, version long"
EVENT_SCHEMA = f"{PAIR_SCHEMA}, rule_id long, valid_from long, is_rule boolean, batch long"
ALERT_SCHEMA = "user_id string, seq long, rule_id long, action1 string, action2 string, version long, batch long"
#: Pairs that are stored together; blocks of more than twice as many are cut.
BLOCK = 256
#: Start of a slot's first block, before all rows.
FIRST = (False, "", -2 ** 63)


class ActionPairs(StatefulProcessor):
    """Each action of a slot's users with the same user's action before it, by ``seq``.

    A pair whose first action changes because a row arrived late is returned
    again with a higher version.  The pairs of a slot are stored in order of
    user and ``seq``, cut into blocks of neighbours.  New rows touch only the
    blocks where they belong, however far apart the values of ``seq`` lie."""

    def init(self, handle) -> None:
        self.slot = handle.getValueState("slot", "starts string, version long")
        self.blocks = handle.getMapState("blocks", "no_user boolean, user_id string, seq long", "pairs string")

    def pairs(self, new: dict[tuple, tuple]) -> Iterator[tuple]:
        """The pairs that new rows make or change.  Rows go by ``(no_user, user_id,
        seq)``; new ones have a time and an action, and stored ones the action
        before it as well."""
        saved, version = self.slot.get() if self.slot.exists() else (None, 1)
        starts = [tuple(start) for start in json.loads(saved)] if saved else [FIRST]
        places, cuts, last = defaultdict(list), set(starts), None
        for row in new:
            places[bisect_right(starts, row) - 1].append(row)
        for i in sorted({*places, *(i + 1 for i in places if i + 1 < len(starts))}):
            # Without new rows, a block changes only if its first row follows a new one of the same user.
            if i not in places and (last is None or last[0][:2] != starts[i][:2]):
                continue
            block = {tuple(row[:3]): row[3:] for row in json.loads(self.blocks.getValue(starts[i])[0])} if saved else {}
            old = set(block)
            block |= {row: [*new[row], block[row][2] if row in old else None] for row in places.get(i, ())}
            before, rows = last, []
            for row, (ts, action, first) in sorted(block.items()):
                follows = before is not None and before[0][:2] == row[:2]
                first = before[1] if follows else first
                if row in new or follows and before[0] in new:
                    yield None if row[0] else row[1], row[2], ts, first, action, version + 1 if row in old else 1
                rows.append((*row, ts, action, first))
                before = row, action
            last = before if before[0] in new else None
            size = BLOCK if len(rows) > 2 * BLOCK else len(rows)
            for at in range(0, len(rows), size):
                start = rows[at][:3] if at else starts[i]
                self.blocks.updateValue(start, (json.dumps(rows[at:at + size]),))
                cuts.add(start)
        self.slot.update((json.dumps(sorted(cuts)), version + 1))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            new = {}
            for user, seq, ts, action in frame[["user_id", "seq", "ts", "action"]].itertuples(index=False, name=None):
                named = isinstance(user, str)
                new[not named, user if named else "", int(seq)] = int(ts), action if isinstance(action, str) else None
            found = pd.DataFrame(self.pairs(new), columns=["user_id", "seq", "ts", "action1", "action2", "version"])
            yield found.astype({"user_id": object, "action1": object, "action2": object})

    def close(self) -> None:
        pass


def judge(out: str):
    """A batch writer that stores new pairs and rules and the alerts they change."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        events = spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/events").where(F.col("batch") <= batch_id)
        rules = events.where("is_rule").select("rule_id", "action1", "action2", "valid_from", "batch")
        since = rules.where(F.col("batch") == batch_id).agg(F.min("valid_from")).first()[0]
        own = F.col("batch") == batch_id
        pairs = events.where(~F.col("is_rule")).where(own if since is None else own | (F.col("ts") >= since))
        rules = rules_in_force(rules.drop("batch"))
        if rules.count() <= BROADCAST_ROW_LIMIT:
            rules = F.broadcast(rules)
        p, r = pairs.alias("p"), rules.alias("r")
        held = (F.col("p.action1") == F.col("r.action1")) & (F.col("p.action2") == F.col("r.action2")) & (
            F.col("p.ts") >= F.col("r.valid_from")) & (F.col("r.valid_to").isNull() | (F.col("p.ts") < F.col("r.valid_to")))
        judged = p.join(r, held, "left").select("p.user_id", "p.seq", "r.rule_id", "p.action1", "p.action2", "p.version", (~own).alias("again"))
        # Without an alert, only a pair that may have had one before needs a row.
        judged.where("rule_id is not null or version > 1 or again").drop("again").write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")

    return write


def rule_alert_stream_job(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Alerts on users' action pairs, both ``user_actions`` and
    ``action_rules`` read as streams.

    One row per action whose previous action (by ``seq``) and own action equal
    the pair of the rule in force at its time: the rule with the largest
    ``valid_from`` up to it, on a tie the largest ``rule_id``.  Returns
    ``user_id, seq, rule_id, action1, action2``.  A null action is a previous
    action too, but matches nothing.  ``out``/alerts holds every alert as it
    was raised; a later version of a pair or rule replaces it.
    """
    out = out or run_folder(spark, "rule_alert_stream_job")
    actions = stream_table(spark, base, "user_actions", max_files).select("seq", "user_id", "action", "ts")
    pairs = processed(actions.withColumn("slot", slot("user_id")), "slot", ActionPairs(), PAIR_SCHEMA, "none")
    rules = stream_table(spark, base, "action_rules", max_files)
    empty = {"user_id": "string", "seq": "long", "ts": "long", "version": "long"}
    rules = rules.select(*(F.lit(None).cast(t).alias(c) for c, t in empty.items()), "action1", "action2",
                         F.col("rule_id").cast("long"), F.col("valid_from").cast("long"), F.lit(True).alias("is_rule"))
    pairs = pairs.withColumns({"rule_id": F.lit(None).cast("long"), "valid_from": F.lit(None).cast("long"), "is_rule": F.lit(False)})
    start(pairs.unionByName(rules), out, judge(out)).awaitTermination()
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")
    last = alerts.groupBy("seq").agg(F.max_by(F.struct("user_id", "rule_id", "action1", "action2"), F.struct("version", "batch")).alias("last"))
    return last.where("last.rule_id is not null").select("last.user_id", "seq", "last.rule_id", "last.action1", "last.action2")
