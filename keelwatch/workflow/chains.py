"""Per-key state machines that track each order or padlock through a sequence of requests.

Whether a request applies depends on all earlier ones, so each group's requests are folded sequentially. Each fold
is capped at the per-task row limit. Larger groups continue in another pass, which first skips to the next
applicable request, so any number of conflicting requests costs only one pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.lists import collect_sorted_structs
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_summary, max_group_rows

# Appending to an array copies it, so the fold accumulates applied requests in blocks of this many steps.
BLOCK_SIZE = 256


@dataclass(frozen=True, eq=False)
class KeyedStateMachine:
    """A state machine per `key`, with `applies` as the guard condition and `leads_to` as the transition function.

    The `reported` fields of the resulting state are emitted with each applied step.
    """

    key: str
    applies: Callable[[Column, Column], Column]
    leads_to: Callable[[Column, Column], Column]
    reported: Sequence[str]

    def applied(self, steps: DataFrame, groups: OrderedGroups) -> DataFrame:
        """Run the steps in order and return the key, `request_id` and resulting state (`leaves`) of each applied step.

        Each input row contains the key, `request_id`, the `step` and the group's stored `state`.
        """
        if groups.is_hot is None:
            return self._listed(
                checkpoint(self._folded(steps, F.lit(None).cast("long")))
            )
        steps = groups.positions(steps, size="total").withColumn("resume_at", F.lit(1))
        cutoff = F.col("resume_at") + max_group_rows(steps.sparkSession)
        pass_results = []
        while True:
            folded = self._folded(
                steps.filter(F.col("posicao") < cutoff),
                F.when(cutoff <= F.col("total"), cutoff),
            )
            folded, metrics = checkpoint_with_metrics(folded, cuts=F.count("cut_at"))
            pass_results.append(self._listed(folded))
            if not metrics["cuts"]:
                return union_all(pass_results)
            steps = checkpoint(self._still_possible(steps, folded))

    def _folded(self, steps: DataFrame, cutoff: Column) -> DataFrame:
        grouped = steps.groupBy(self.key).agg(
            F.first("state").alias("state"),
            F.first(cutoff).alias("cut_at"),
            collect_sorted_structs(["request_id", "step"], by=["request_id"]).alias(
                "steps"
            ),
        )
        return grouped.select(self.key, "cut_at", self._outcome.alias("outcome"))

    def _listed(self, folded: DataFrame) -> DataFrame:
        return folded.select(self.key, F.inline("outcome.applied"))

    @cached_property
    def _outcome(self) -> Column:
        """Expression that folds the `steps` array into a struct of the final `state` and the `applied` requests."""

        def build_entry(request: Column, state: Column) -> Column:
            reported_state = F.struct(
                *(state[name].alias(name) for name in self.reported)
            )
            return F.array(
                F.struct(
                    request["request_id"].alias("request_id"),
                    reported_state.alias("leaves"),
                )
            )

        empty_applied = F.slice(build_entry(F.col("steps")[0], F.col("state")), 1, 0)

        def fold_step(acc: Column, request: Column) -> Column:
            def record_transition(state: Column) -> Column:
                applied = F.concat(acc["applied"], build_entry(request, state))
                return F.struct(state.alias("state"), applied.alias("applied"))

            next_acc = F.transform(
                F.array(self.leads_to(request["step"], acc["state"])), record_transition
            )[0]
            return F.when(
                self.applies(request["step"], acc["state"]), next_acc
            ).otherwise(acc)

        def fold_block(acc: Column, start: Column) -> Column:
            return F.aggregate(
                F.slice("steps", start, BLOCK_SIZE),
                acc.withField("applied", empty_applied),
                fold_step,
                lambda block_acc: block_acc.withField(
                    "applied", F.concat(acc["applied"], block_acc["applied"])
                ),
            )

        block_starts = F.sequence(F.lit(1), F.size("steps"), F.lit(BLOCK_SIZE))
        return F.aggregate(
            block_starts, F.struct("state", empty_applied.alias("applied")), fold_block
        )

    def _still_possible(self, steps: DataFrame, folded: DataFrame) -> DataFrame:
        """Return each group's unprocessed steps, starting from the first that applies to its current state."""
        cutoffs = folded.dropna(subset="cut_at").select(
            self.key, "cut_at", "outcome.state"
        )
        remaining = join_summary(
            steps.drop("state", "resume_at"), cutoffs, [self.key]
        ).filter("posicao >= cut_at")
        applicable = remaining.filter(self.applies(F.col("step"), F.col("state")))
        resume_positions = applicable.groupBy(self.key).agg(
            F.min("posicao").alias("resume_at")
        )
        return (
            join_summary(remaining, resume_positions, [self.key])
            .filter("posicao >= resume_at")
            .drop("cut_at")
        )
