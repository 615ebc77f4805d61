"""Worst-case fault injection for the detector, used to validate recovery with a new store."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from riskloom.models.bundles import ModelBundle
from riskloom.operators.reconciliation import alerts_for
from riskloom.sources.replay import Replay
from riskloom.sources.store import DecisionStore
from riskloom.streaming.detector import Detector


@dataclass(kw_only=True)
class _FaultInjectingDetector(Detector):
    messages: Replay
    has_stopped: bool = False

    def store_transactions(self, transactions: DataFrame, batch_no: int) -> None:
        super().store_transactions(transactions, batch_no)
        is_near_end = len(self.messages.waiting()) <= 1
        if (
            is_near_end
            or not alerts_for(self.store.transactions.read([batch_no])).isEmpty()
        ):
            self.has_stopped = True
            raise InterruptedError(
                f"recovery drill: stopping before batch {batch_no}'s alerts"
            )


def run_recovery_drill(
    messages: Replay, bundle: ModelBundle, store: DecisionStore
) -> None:
    """Fail the detector between its two writes, resume it to completion, then restart it again.

    The failure is injected in the first batch that produces an alert, and no later than the
    second-to-last batch. Afterwards the store should hold every decision and alert exactly once.
    """
    failing_detector = _FaultInjectingDetector(store, bundle, messages=messages)
    try:
        failing_detector.on_messages(messages.stream()).replay(messages)
    except StreamingQueryException:
        if not failing_detector.has_stopped:
            raise

    restarted_job = Detector(store, bundle).on_messages(messages.stream())
    restarted_job.replay(messages)
    restarted_job.catch_up()
