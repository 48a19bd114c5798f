"""CRM call logs that let a job be interrupted at any point without sending duplicate requests."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.operators import delivery
from permitloom.operators.delivery import STOP_STATUSES, Crm
from permitloom.sources.outputs import Outputs, Table, materialize


class StepWatermark:
    """Tracks, per table, the step before which all rows are fully processed.

    Runs read incrementally from the watermark, so their cost does not grow with table history.
    ``rewind`` forces a full read.
    """

    def __init__(self, outputs: Outputs, name: str, rewind: bool = False):
        self._table = outputs.table(name)
        use_stored = self._table.exists() and not rewind
        self._steps = self._table.read().first().asDict() if use_stored else {}

    def unsettled(self, table: Table) -> DataFrame:
        """Return the table's rows at or after the watermark."""
        return table.read_since(self._steps.get(table.name, 0))

    def store(self, tables: Sequence[Table], all_settled: bool) -> None:
        """Save the watermark, advancing it to each table's next step only if nothing is pending."""
        steps = {
            table.name: (
                table.next_step() if all_settled else self._steps.get(table.name, 0)
            )
            for table in tables
        }
        columns = (F.lit(step).alias(name) for name, step in steps.items())
        self._table.replace(self._table.spark.range(0, 1, 1, 1).select(*columns))


class CallLog:
    """Sends CRM requests identified by ``keys`` and logs every call to the ``answers`` table.

    Requests are sent in waves, each saved first to the write-ahead log ``<name>_waves``. If a
    wave's responses are never logged, its calls are marked in doubt. These are retried only when
    ``resend_in_doubt`` is set, so that someone can first check whether they reached the CRM.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        keys: Sequence[str],
        crm: Crm,
        resend_in_doubt: bool,
    ):
        self.answers = outputs.table(name)
        self._waves = outputs.table(f"{name}_waves")
        self._keys = list(keys)
        self._crm = crm
        self._is_settled = (
            delivery.is_terminal_response()
            | delivery.is_in_doubt() & F.lit(not resend_in_doubt)
        )

    def send(
        self, requests: DataFrame, watermark: StepWatermark, pause_seconds: float = 0
    ) -> bool:
        """Send pending requests and return whether all are now settled (need no retry).

        Raises ``ConnectionError`` after any wave in which a request's last attempt returns one of
        ``STOP_STATUSES``.
        """
        self._log_lost_wave()
        pending = requests.select(*self._keys, "path", "payload")
        if self.answers.exists():
            settled = watermark.unsettled(self.answers).filter(self._is_settled)
            pending = pending.join(settled, self._keys, "left_anti")
        pending = materialize(pending)
        n_pending = pending.count()
        n_waves = math.ceil(n_pending / self._crm.calls_per_wave) or int(
            not self.answers.exists()
        )
        pending = pending.withColumn(
            "wave", F.pmod(F.xxhash64(*self._keys), F.lit(max(n_waves, 1)))
        )
        if n_waves > 1:
            pending = materialize(pending.repartition("wave"), partition_by=["wave"])
        waves = (
            pending.filter(F.col("wave") == wave_no).drop("wave")
            for wave_no in range(n_waves)
        )
        return sum(self._send_wave(wave, pause_seconds) for wave in waves) == n_pending

    def in_doubt(self, watermark: StepWatermark) -> DataFrame:
        """Return the keys whose latest call has an unknown outcome."""
        latest_in_doubt = F.max_by(delivery.is_in_doubt(), "call_id").alias("in_doubt")
        status_by_key = (
            watermark.unsettled(self.answers).groupBy(self._keys).agg(latest_in_doubt)
        )
        return status_by_key.filter("in_doubt").drop("in_doubt")

    def _send_wave(self, requests: DataFrame, pause_seconds: float) -> int:
        wave_no = self.answers.next_step()
        partitioned = requests.repartition(self._crm.connections, *self._keys)
        timestamped = partitioned.withColumn("begun_at", F.current_timestamp())
        staged = self._waves.replace(
            timestamped.sortWithinPartitions(self._keys), wave_no
        )
        try:
            responses = delivery.send_requests(
                staged, self._keys, self._crm, wave_no, pause_seconds
            )
            with settings.arrow_batches_of(
                requests.sparkSession, delivery.BUFFER_BYTES
            ):
                responses = self.answers.append(responses)
        finally:
            self._log_lost_wave()
        stop_status_expr = F.max(
            F.when(F.col("http_status").isin(*STOP_STATUSES), F.col("http_status"))
        )
        latest_attempts = responses.groupBy(self._keys).agg(
            F.max_by("http_status", "call_id").alias("http_status"),
            F.bool_or(self._is_settled).alias("settled"),
        )
        stop_status, n_settled = latest_attempts.agg(
            stop_status_expr, F.count_if("settled")
        ).first()
        if stop_status:
            raise ConnectionError(
                f"Sending stopped, as the CRM answers with status {stop_status}. "
                "All calls so far are logged, and a rerun goes on from here."
            )
        return n_settled

    def _log_lost_wave(self) -> None:
        wave_no = self.answers.next_step()
        if self._waves.next_step() > wave_no:
            self.answers.append(
                delivery.build_in_doubt_log(self._waves.read(), self._keys, wave_no)
            )
