"""File and row counts that every run on stored datasets must reconcile before it commits.

The counts come from four independent sources: the input listing, the records being written to the data files, the
manifest built by reading those files back, and the sections. All but the first are collected as observed metrics
while their table is written, so they require no extra parsing or scans.
"""

from dataclasses import dataclass


class ReconciliationError(RuntimeError):
    """Files or rows were lost or duplicated during the run. Nothing was committed."""


@dataclass(frozen=True)
class RunLedger:
    """Metrics for one run. *Kept* files are existing files retained in the datasets whose metadata the run rebuilds.

    A quarantined (``set_aside``) file yields no rows, unless it was read in splits and only some of them are invalid.
    """

    job: str
    target_file_bytes: int
    data_files: int
    bytes_read: int
    bytes_stored: int
    files_listed: int
    files_stored: int
    files_set_aside: int
    files_deleted: int
    files_kept: int
    files_in_sections: int
    rows_read: int
    rows_stored: int
    rows_set_aside: int
    rows_kept: int
    rows_in_sections: int

    def check(self) -> None:
        """Raise ``ReconciliationError`` unless all file and row counts reconcile."""
        checks = {
            "files were listed": (
                self.files_listed,
                self.files_stored + self.files_set_aside + self.files_deleted,
            ),
            "rows were read": (self.rows_read, self.rows_stored + self.rows_set_aside),
            "files are in sections": (
                self.files_in_sections,
                self.files_stored + self.files_kept,
            ),
            "rows are in sections": (
                self.rows_in_sections,
                self.rows_stored + self.rows_kept,
            ),
        }
        if mismatches := [
            f"{actual} {label}, but the manifest has {expected}"
            for label, (actual, expected) in checks.items()
            if actual != expected
        ]:
            raise ReconciliationError(
                f"The {self.job} was not applied: {'; '.join(mismatches)}."
            )
