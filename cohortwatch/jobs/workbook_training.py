"""Resumable pipeline from raw registry workbooks to deployed GPA models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.execution import cached
from cohortwatch.jobs.gpa_training import train_gpa
from cohortwatch.jobs.ingest import extract_workbooks, load_history
from cohortwatch.learning.presets import FAST_PRESET, SearchPreset
from cohortwatch.sources.outputs import Run
from cohortwatch.sources.storage import VersionedFolder, exists, read_text, write_text
from cohortwatch.sources.workbooks import SHEET_KEY, cells_to_rows

_INPUT_FILE = "_input"


def train_from_workbooks(
    files: DataFrame, output_dir: str, preset: SearchPreset = FAST_PRESET
) -> Run:
    """Parse the workbooks, build the training table and run ``train_gpa`` on it.

    The stages write to ``cells``, ``history`` and ``models`` under ``output_dir``. A stage is
    skipped if it has already completed on the same input. Returns the run containing the models.
    """
    spark = files.sparkSession

    def extract(stage_dir: str) -> Run:
        return extract_workbooks(files, stage_dir)

    def conform(stage_dir: str) -> Run:
        with cached(cells_to_rows(cells_run.table("cells"))) as sheet_rows:
            return load_history(sheet_rows, SHEET_KEY, stage_dir)

    def train(stage_dir: str) -> Run:
        return train_gpa(
            history_run.table("history"), stage_dir, preset, key=[*SHEET_KEY, "row_no"]
        )

    cells_run = _run_or_reuse_stage(
        spark, f"{output_dir}/cells", _compute_fingerprint(files), extract
    )
    history_run = _run_or_reuse_stage(
        spark, f"{output_dir}/history", cells_run.folder, conform
    )
    return _run_or_reuse_stage(
        spark, f"{output_dir}/models", f"{history_run.folder} {preset}", train
    )


def _compute_fingerprint(files: DataFrame) -> str:
    """Return a fingerprint that changes when any file is added, removed or modified."""
    checksum = F.bit_xor(F.xxhash64("file_id", "file_bytes"))
    return "{} files, checksum {}".format(*files.agg(F.count("*"), checksum).first())


def _run_or_reuse_stage(
    spark: SparkSession, stage_dir: str, fingerprint: str, job: Callable[[str], Run]
) -> Run:
    """Reuse the stage's latest run if its input matches ``fingerprint``, otherwise run ``job``."""
    if latest_version := next(VersionedFolder(spark, stage_dir).newest_first(), None):
        fingerprint_path = f"{latest_version.path}/{_INPUT_FILE}"
        if (
            exists(spark, fingerprint_path)
            and read_text(spark, fingerprint_path) == fingerprint
        ):
            return Run(spark, latest_version.path)
    run = job(stage_dir)
    write_text(spark, f"{run.folder}/{_INPUT_FILE}", fingerprint)
    return run
