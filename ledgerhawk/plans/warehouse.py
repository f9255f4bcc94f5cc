"""The warehouse as lazily built DataFrames over the raw inputs.

:class:`Warehouse` derives, on first use, every table of the model from the
raw inputs: transaction facts and quarantine, the file calendar, the blacklist
facts, the four type-2 histories and the point-in-time enrichment.  Nothing is computed until a job asks for a result; a job that
needs only the facts never builds a history.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerhawk.operators import asof, blacklist, history, transactions
from ledgerhawk.session import scratch_dir
from ledgerhawk.sources.tables import Sources


class Warehouse:
    """Derived tables of the warehouse model.

    With ``materialize`` (the default) the small, much-reused tables -- the
    file calendar and the four histories -- are written under the session's
    checkpoint folder when first built, so later plans read them instead of
    re-deriving them.  Spark knows the size of what it reads, and so broadcasts
    small histories rather than shuffling the transactions to meet them.
    """

    def __init__(self, sources: Sources, materialize: bool = True):
        self.src = sources
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = scratch_dir(df.sparkSession, "warehouse-table")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    # -- facts ---------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return transactions.load_transactions(self.src.transaction_feed)

    @cached_property
    def stored_facts(self) -> DataFrame:
        """The facts, written once for jobs that read them several times."""
        return self._keep(self.facts)

    @cached_property
    def quarantine(self) -> DataFrame:
        return transactions.quarantine_lines(self.src.transaction_feed)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._keep(
            transactions.file_calendar(
                self.src.transaction_feed, self.src.terminal_snapshots, self.src.passport_blacklist
            )
        )

    @cached_property
    def blacklist_facts(self) -> DataFrame:
        return blacklist.load_blacklist(self.src.passport_blacklist)

    @cached_property
    def blacklist_first(self) -> DataFrame:
        return blacklist.first_entries(self.blacklist_facts)

    # -- histories -------------------------------------------------------------
    @cached_property
    def client_history(self) -> DataFrame:
        return self._keep(history.replay_dump_history(self.src.client_dumps, self.calendar, history.CLIENTS))

    @cached_property
    def account_history(self) -> DataFrame:
        return self._keep(history.replay_dump_history(self.src.account_dumps, self.calendar, history.ACCOUNTS))

    @cached_property
    def card_history(self) -> DataFrame:
        return self._keep(history.replay_dump_history(self.src.card_dumps, self.calendar, history.CARDS))

    @cached_property
    def terminal_history(self) -> DataFrame:
        return self._keep(history.replay_snapshot_history(self.src.terminal_snapshots, self.calendar))

    # -- enrichment --------------------------------------------------------------
    @cached_property
    def card_timeline(self) -> DataFrame:
        return asof.card_timeline(self.card_history, self.account_history, self.client_history, self.blacklist_first)

    @cached_property
    def enriched(self) -> DataFrame:
        return asof.enrich_transactions(
            self.facts, self.card_history, self.account_history, self.client_history,
            self.terminal_history, self.blacklist_first,
        )

    @cached_property
    def stored_enriched(self) -> DataFrame:
        """The enriched transactions, written once for jobs that read them several times."""
        return self._keep(self.enriched)
