"""Resumable end-to-end pipeline from the raw chat log to the cluster reports."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics import schemas
from convolytics.errors import InputError
from convolytics.jobs import (
    cluster_reports,
    clustered_stages,
    conversation_features,
    fan_profiles,
    stage_conversations,
)
from convolytics.learning.embeddings import Encoder, WordVectorEncoder
from convolytics.operators import pairs, segments, vocabulary
from convolytics.operators.joins import lookup_join
from convolytics.profiling.backends import RecordedBackend
from convolytics.profiling.inference import Backend, CallPolicy
from convolytics.profiling.prompts import DEFAULT_PROMPT, Prompt
from convolytics.profiling.store import ProfileStore
from convolytics.sources import files
from convolytics.sources.tables import (
    load,
    read_table,
    table_path,
    write_parquet,
    write_text,
)
from convolytics.sources.workspace import materialize

logger = logging.getLogger(__name__)

PHASES = ("features", "stages", "profiles", "clusters", "reports")
OUTPUTS = {
    "conversation_features": (
        "conversation_features.csv",
        schemas.CONVERSATION_FEATURES,
    ),
    "stage_conversations": ("stage_conversations.csv", schemas.STAGE_CONVERSATIONS),
    "fan_profiles": ("fan_profiles.csv", schemas.FAN_PROFILES),
    "embeddings_without_profile": (
        clustered_stages.TEXT_VECTORS_FILE,
        schemas.STAGE_VECTORS,
    ),
    "embeddings_with_profile": (
        clustered_stages.FUSED_VECTORS_FILE,
        schemas.STAGE_VECTORS,
    ),
    "clustered_stages": (
        clustered_stages.LABELLED_STAGES_FILE,
        schemas.CLUSTERED_STAGES,
    ),
}
TOKEN_USAGE_FILE = "token_usage.parquet"
PLAYBOOK_FILE = "playbook.md"

_SUMMARY_FILES = [
    "cluster_playbook.parquet",
    "cluster_value.parquet",
    "cluster_top_words.parquet",
]
_OUTPUTS_BY_PHASE = {
    "features": [OUTPUTS["conversation_features"][0]],
    "stages": [OUTPUTS["stage_conversations"][0]],
    "profiles": [OUTPUTS["fan_profiles"][0], TOKEN_USAGE_FILE],
    "clusters": [
        clustered_stages.TEXT_VECTORS_FILE,
        clustered_stages.FUSED_VECTORS_FILE,
        clustered_stages.PASSAGES_FILE,
        clustered_stages.LABELS_FILE,
        clustered_stages.LABELLED_STAGES_FILE,
    ],
    "reports": [*_SUMMARY_FILES, *cluster_reports.REPORT_FILES, PLAYBOOK_FILE],
}


class FullAnalysis:
    """Pipeline from a data directory to an output directory. Phases share data only via tables.

    All input schemas are validated on construction, before any phase runs. ``backend`` defaults to
    replaying the data directory's recorded replies, and ``encoder`` defaults to its word vectors.
    ``prompt``, ``policy`` and ``pairs_per_wave`` are passed to the profile job. ``piece_chars``
    keeps long stage texts split across multiple rows throughout the pipeline.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        backend: Backend | None = None,
        encoder: Encoder | None = None,
        piece_chars: int | None = None,
        prompt: Prompt = DEFAULT_PROMPT,
        policy: CallPolicy | None = None,
        pairs_per_wave: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.piece_chars = piece_chars
        self.call_options = {
            "prompt": prompt,
            "policy": policy,
            "pairs_per_wave": pairs_per_wave,
        }
        self.log_path = table_path(data_dir, "chat_log")
        for name in ("chat_log", "pair_features"):
            load(spark, data_dir, name)
        has_cache = files.exists(spark, table_path(data_dir, "profile_cache"))
        self.earlier_profiles = (
            load(spark, data_dir, "profile_cache") if has_cache else None
        )
        self.backend = backend or RecordedBackend(load(spark, data_dir, "llm_replies"))
        self.encoder = encoder or WordVectorEncoder(
            load(spark, data_dir, "word_vectors")
        )

    def run(self, stop_after: str = PHASES[-1], redo: str | None = None) -> list[str]:
        """Run unfinished phases through ``stop_after``, forcing ``redo``; return the phases run.

        Each attempt at a phase writes a start marker under ``_finished``, and a completion marker
        once all its output is written. The completion marker names the upstream attempt it was
        built on. A phase is therefore finished only if its latest attempt completed against the
        latest upstream attempt and its outputs still exist.
        """
        for phase in stop_after, redo or stop_after:
            if phase not in PHASES:
                raise InputError(
                    f"Unknown phase {phase!r}; choose from {', '.join(PHASES)}"
                )
        runners = (
            self._features,
            self._stages,
            self._profiles,
            self._clusters,
            self._reports,
        )
        executed_phases, upstream_attempt = [], "input"
        for phase, run_phase in zip(PHASES[: PHASES.index(stop_after) + 1], runners):
            marker_dir = f"{self.output_dir}/_finished/{phase}"
            *_, attempt = attempts = [
                "never",
                *files.list_names(self.spark, marker_dir),
            ]
            markers = [f"{marker_dir}/{attempt}/after-{upstream_attempt}"]
            markers += [
                f"{self.output_dir}/{name}/_SUCCESS"
                for name in _OUTPUTS_BY_PHASE[phase]
            ]
            if phase != redo and all(
                files.exists(self.spark, path) for path in markers
            ):
                logger.info("Phase %s is already finished", phase)
            else:
                attempt = f"{len(attempts):06d}-{uuid.uuid4().hex}"
                files.touch(self.spark, f"{marker_dir}/{attempt}/started")
                run_phase()
                files.touch(
                    self.spark, f"{marker_dir}/{attempt}/after-{upstream_attempt}"
                )
                executed_phases.append(phase)
            upstream_attempt = attempt
        return executed_phases

    def path(self, output_name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{OUTPUTS[output_name][0]}"

    def read(self, output_name: str) -> DataFrame:
        """Read the named output table."""
        return read_table(self.spark, self.path(output_name), OUTPUTS[output_name][1])

    def summary(self) -> DataFrame:
        """Return the row count and distinct pair count of each written output."""

        def summarise_output(output_name: str) -> DataFrame:
            rows_per_pair = self.read(output_name).groupBy(*schemas.PAIR_KEY).count()
            return rows_per_pair.agg(
                F.lit(output_name).alias("output_name"),
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.count("*").alias("pair_count"),
            )

        return reduce(DataFrame.union, map(summarise_output, OUTPUTS))

    def _features(self) -> None:
        conversation_features.run(
            self.spark, self.log_path, self.path("conversation_features")
        )

    def _stages(self) -> None:
        features_path = self.path("conversation_features")
        stages_path = self.path("stage_conversations")
        stage_conversations.run(
            self.spark,
            self.log_path,
            features_path,
            stages_path,
            piece_chars=self.piece_chars,
        )

    def _profiles(self) -> None:
        store_path = f"{self.output_dir}/profile_store"
        store = ProfileStore(self.spark, store_path)
        if self.earlier_profiles is not None and not store.table.version():
            store.upsert(self.earlier_profiles)
        paths = self.log_path, store_path, self.path("fan_profiles")
        usage_path = f"{self.output_dir}/{TOKEN_USAGE_FILE}"
        fan_profiles.run(
            self.spark, *paths, self.backend, usage_path=usage_path, **self.call_options
        )

    def _clusters(self) -> None:
        stages_path = self.path("stage_conversations")
        pair_features_path = table_path(self.data_dir, "pair_features")
        clustered_stages.run(
            self.spark, stages_path, pair_features_path, self.output_dir, self.encoder
        )

    def _reports(self) -> None:
        labels_path = f"{self.output_dir}/{clustered_stages.LABELS_FILE}"
        cluster_reports.run(self.spark, self.log_path, labels_path, self.output_dir)
        labels = cluster_reports.read_labels(self.spark, labels_path)
        sessions = self.read("conversation_features").withColumnsRenamed(
            {"conversation_start": "session_start", "conversation_end": "session_end"}
        )
        totals = materialize(pairs.lifetime_totals(sessions))
        passages = self.spark.read.parquet(
            f"{self.output_dir}/{clustered_stages.PASSAGES_FILE}"
        )
        reports = [
            segments.build_playbook(labels, totals),
            segments.value_summary(labels, totals),
            vocabulary.top_words(lookup_join(passages, labels, schemas.STAGE_KEY)),
        ]
        written = [
            write_parquet(df, f"{self.output_dir}/{name}")
            for name, df in zip(_SUMMARY_FILES, reports)
        ]
        pages = (
            segments.render_playbook_pages(*written)
            .coalesce(1)
            .sortWithinPartitions("value_rank")
        )
        write_text(pages.select("page"), f"{self.output_dir}/{PLAYBOOK_FILE}")
