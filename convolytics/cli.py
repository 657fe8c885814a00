"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from convolytics import schemas
from convolytics.errors import InputError, OutputError
from convolytics.jobs import (
    cached_profiles,
    cluster_count,
    cluster_refit,
    cluster_reports,
    clustered_stages,
    condensed_profiles,
    conversation_features,
    fan_profiles,
    learned_embeddings,
    packed_profiles,
    stage_conversations,
)
from convolytics.jobs.full_analysis import PHASES, FullAnalysis
from convolytics.jobs.stored_clusters import ClusterStore
from convolytics.learning import embeddings, latent
from convolytics.learning.clustering import MAX_K
from convolytics.learning.embeddings import Encoder, HashingEncoder, WordVectorEncoder
from convolytics.learning.gap_statistic import NUM_REFERENCE_SETS
from convolytics.learning.kmeans import DEFAULT_NUM_CLUSTERS, DEFAULT_SEED
from convolytics.operators.near_strings import EDIT_SHARE
from convolytics.plans import (
    fans,
    log,
    predictions,
    profiles,
    segments,
    sessions,
    stages,
    streams,
    vectors,
)
from convolytics.profiling.backends import ClientBackend, HttpBackend, RecordedBackend
from convolytics.profiling.inference import CallPolicy
from convolytics.profiling.packing import DEFAULT_SLOTS
from convolytics.profiling.prompts import DEFAULT_PROMPT, read_prompt
from convolytics.profiling.replies import first_replies
from convolytics.session import build_session
from convolytics.sources.tables import (
    read_table,
    require_input,
    write_csv,
    write_parquet,
)
from convolytics.streaming.log import (
    CleanLogStream,
    HourlyRevenueStream,
    PairStateStream,
)
from convolytics.streaming.profiles import ProfileStream
from convolytics.streaming.sessions import InactivityAlertStream, SessionStream

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        log,
        sessions,
        stages,
        profiles,
        vectors,
        segments,
        fans,
        streams,
        predictions,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
STREAMS = {
    "clean-log": CleanLogStream,
    "sessions": SessionStream,
    "pair-state": PairStateStream,
    "hourly-revenue": HourlyRevenueStream,
    "inactivity-alerts": InactivityAlertStream,
    "profiles": ProfileStream,
}


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write revenue, engagement and recency per session."""
    gap = timedelta(hours=args.gap_hours)
    conversation_features.run(spark, args.log, args.output, gap, args.learn_gaps)


def _stages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one text per lifecycle stage."""
    paths = (args.log, args.features, args.output, args.quarantine)
    stage_conversations.run(spark, *paths, args.piece_chars)


def _build_llm_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the backend, prompt and call policy (rate limits, save interval) from the arguments."""
    backend, prompt = None, DEFAULT_PROMPT
    if args.client:
        backend = ClientBackend(pkgutil.resolve_name(args.client), args.client)
    elif args.hosted:
        backend = HttpBackend(*args.hosted, args.key_variable)
    elif args.replay:
        backend = RecordedBackend(read_table(spark, args.replay, schemas.LLM_REPLIES))
    if args.templates:
        templates = read_table(spark, args.templates, schemas.PROMPT_TEMPLATES)
        prompt = read_prompt(templates, args.template)
    policy = CallPolicy(
        requests_per_minute=args.requests_per_minute,
        tokens_per_minute=args.tokens_per_minute,
        concurrency=args.concurrency,
        save_seconds=args.save_seconds,
    )
    return dict(backend=backend, prompt=prompt, policy=policy)


def _profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the pairs missing from the store, and export all profiles."""
    paths = args.log, args.store, args.output
    options = dict(_build_llm_options(spark, args), pairs_per_wave=args.pairs_per_save)
    stale_options = {"redo_stale": args.redo_stale, "only_stale": args.only_stale}
    fan_profiles.run(spark, *paths, usage_path=args.usage, **options, **stale_options)


def _packed_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the pairs missing from the store, batching several transcripts per call."""
    messages = read_table(spark, args.log, schemas.CHAT_LOG)
    packed_profiles.run(
        messages, args.store, slots=args.slots, **_build_llm_options(spark, args)
    )


def _cached_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all profiles, calling the LLM only on cache misses."""
    messages = read_table(spark, args.log, schemas.CHAT_LOG)
    cached_profiles.run(
        messages, args.cache, slots=args.slots, **_build_llm_options(spark, args)
    )


def _condense(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge recorded replies into profiles, deduplicating near-identical statements."""
    replies = first_replies(read_table(spark, args.replies, schemas.LLM_REPLIES))
    condensed_profiles.run(replies, args.output, args.edit_share)


def _learn_encoder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a text encoder on the log, and write every stage's vector."""
    messages = read_table(spark, args.log, schemas.CHAT_LOG)
    learned_embeddings.run(messages, args.output, args.width, args.seed)


def _choose_k(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster saved stage vectors, choosing the number of clusters by the gap statistic."""
    vectors_df = read_table(spark, args.vectors, schemas.STAGE_VECTORS)
    scores = read_table(spark, args.pair_features, schemas.PAIR_FEATURES)
    fused = embeddings.append_pair_scores(
        embeddings.filter_valid_vectors(vectors_df, args.width), scores
    )
    cluster_count.run(
        fused, args.width, args.output, args.max_k, args.reference_sets, args.seed
    )


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit clusters, reusing the ids of hand-picked anchors or of a saved model."""
    vectors_df = read_table(spark, args.vectors, schemas.STAGE_VECTORS)
    old_centroids = cluster_refit.read_centroids(spark, args.old)
    cluster_refit.run(vectors_df, old_centroids, args.output, args.k, seed=args.seed)


def _cluster_count(text: str) -> int | None:
    return None if text == "auto" else int(text)


def _build_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.encoder:
        return latent.LearnedEncoder(spark, args.encoder)
    if args.word_vectors:
        return WordVectorEncoder(
            read_table(spark, args.word_vectors, schemas.WORD_VECTORS)
        )
    return HashingEncoder()


def _clusters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Embed and cluster the stages."""
    paths = args.stages, args.pair_features, args.output
    clustered_stages.run(spark, *paths, _build_encoder(spark, args), args.k, args.max_k)


def _labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and store cluster labels or, given updates, refresh the stored ones without refitting."""
    store = ClusterStore(spark, args.store, _build_encoder(spark, args))
    messages = read_table(spark, args.log, schemas.CHAT_LOG)
    scores = read_table(spark, args.pair_features, schemas.PAIR_FEATURES)
    if args.updates:
        store.refresh(
            messages, read_table(spark, args.updates, schemas.CHAT_UPDATES), scores
        )
    else:
        store.fit(messages, scores, args.k)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write stage mix, best times and price points for labelled stages."""
    cluster_reports.run(
        spark, args.log, args.labels, args.output, f"cluster_{args.method}"
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume all phases on a data folder."""
    options = dict(_build_llm_options(spark, args), pairs_per_wave=args.pairs_per_save)
    analysis = FullAnalysis(
        spark, args.data, args.output, piece_chars=args.piece_chars, **options
    )
    analysis.run(args.stop_after, args.redo)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally as Parquet files arrive in a folder."""
    require_input(spark, args.inbox)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    STREAMS[args.name](spark, args.output).watch(
        args.inbox, **trigger
    ).awaitTermination()


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made analyses that 'plans' lists."""
    result = PLANS[args.name](spark, args.data)
    if args.output is None:
        result.show()
    elif args.output.endswith(".csv"):
        write_csv(result, args.output)
    else:
        write_parquet(result, args.output)


def _add_llm_arguments(parser: argparse.ArgumentParser, needs_model: bool) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=needs_model)
    backend_group.add_argument(
        "--client", metavar="MODULE:FUNCTION", help="opens a model client"
    )
    backend_group.add_argument(
        "--hosted", nargs=2, metavar=("URL", "MODEL"), help="chat-completions API"
    )
    backend_group.add_argument(
        "--replay", metavar="PATH", help="recorded calls to replay"
    )
    parser.add_argument(
        "--key-variable", metavar="NAME", help="holds the API key on executors"
    )
    parser.add_argument("--templates", metavar="PATH", help="table of prompt templates")
    parser.add_argument("--template", default="default", help="which of them to use")
    parser.add_argument("--requests-per-minute", type=float, metavar="N")
    parser.add_argument("--tokens-per-minute", type=float, metavar="N")
    parser.add_argument(
        "--concurrency", type=int, metavar="N", help="calls in flight at once"
    )
    parser.add_argument(
        "--save-seconds", type=float, metavar="N", default=CallPolicy.save_seconds
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "convolytics", description="Analyse paid-chat logs on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("plans", help="List the ready-made analyses.").set_defaults(
        action=None
    )

    def add_command(
        name: str, action: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    features_cmd = add_command("features", _features, "log", "output")
    features_cmd.add_argument(
        "--gap-hours", type=float, default=4, help="pause that ends a session"
    )
    features_cmd.add_argument(
        "--learn-gaps", action="store_true", help="learn that pause per account"
    )

    stages_cmd = add_command("stages", _stages, "log", "output")
    stages_cmd.add_argument(
        "--features", metavar="PATH", help="stage only the pairs in this CSV"
    )
    stages_cmd.add_argument(
        "--quarantine", metavar="PATH", help="keep the rows without a time here"
    )

    profiles_cmd = add_command("profiles", _profiles, "log", "store", "output")
    _add_llm_arguments(profiles_cmd, needs_model=True)
    profiles_cmd.add_argument(
        "--usage", metavar="PATH", help="write the run's token usage here"
    )
    profiles_cmd.add_argument(
        "--redo-stale", action="store_true", help="renew overtaken profiles"
    )
    profiles_cmd.add_argument(
        "--only-stale", action="store_true", help="do nothing but that"
    )

    packed_cmd = add_command("packed-profiles", _packed_profiles, "log", "store")
    cached_cmd = add_command("cached-profiles", _cached_profiles, "log", "cache")
    for cmd, default_slots in (packed_cmd, DEFAULT_SLOTS), (cached_cmd, 1):
        _add_llm_arguments(cmd, needs_model=True)
        cmd.add_argument(
            "--slots", type=int, default=default_slots, help="most chunks per request"
        )

    condense_cmd = add_command("condense", _condense, "replies", "output")
    condense_cmd.add_argument(
        "--edit-share", type=float, default=EDIT_SHARE, help="allowed distance"
    )

    encoder_cmd = add_command("encoder", _learn_encoder, "log", "output")
    encoder_cmd.add_argument(
        "--width", type=int, default=latent.WIDTH, help="numbers per vector"
    )

    choose_k_cmd = add_command(
        "choose-k", _choose_k, "vectors", "pair-features", "output"
    )
    choose_k_cmd.add_argument("--width", type=int, default=schemas.STAGE_VECTOR_WIDTH)
    choose_k_cmd.add_argument(
        "--reference-sets", type=int, metavar="N", default=NUM_REFERENCE_SETS
    )

    refit_cmd = add_command("refit", _refit, "vectors", "old", "output")
    for cmd in (encoder_cmd, choose_k_cmd, refit_cmd):
        cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)

    clusters_cmd = add_command(
        "clusters", _clusters, "stages", "pair-features", "output"
    )
    labels_cmd = add_command("labels", _labels, "log", "pair-features", "store")
    labels_cmd.add_argument(
        "--updates", metavar="PATH", help="all deliveries since the log"
    )
    for cmd in (clusters_cmd, labels_cmd):
        encoder_group = cmd.add_mutually_exclusive_group()
        encoder_group.add_argument(
            "--word-vectors", metavar="PATH", help="default: feature hashing"
        )
        encoder_group.add_argument(
            "--encoder", metavar="PATH", help="one that 'encoder' has saved"
        )
    for cmd in (labels_cmd, refit_cmd):
        cmd.add_argument(
            "-k", type=int, default=DEFAULT_NUM_CLUSTERS, help="number of clusters"
        )
    clusters_cmd.add_argument(
        "-k",
        type=_cluster_count,
        default=DEFAULT_NUM_CLUSTERS,
        help="a number, or 'auto'",
    )
    for cmd in (clusters_cmd, choose_k_cmd):
        cmd.add_argument(
            "--max-k", type=int, default=MAX_K, help="most clusters to try"
        )

    reports_cmd = add_command("reports", _reports, "log", "labels", "output")
    reports_cmd.add_argument(
        "--method", choices=["a", "b"], default="a", help="whose labels to use"
    )

    analyse_cmd = add_command("analyse", _analyse, "data", "output")
    _add_llm_arguments(analyse_cmd, needs_model=False)
    analyse_cmd.add_argument("--stop-after", choices=PHASES, default=PHASES[-1])
    analyse_cmd.add_argument(
        "--redo", choices=PHASES, help="run again from this phase on"
    )
    for cmd in (profiles_cmd, analyse_cmd):
        cmd.add_argument("--pairs-per-save", type=int, metavar="N")
    for cmd in (stages_cmd, analyse_cmd):
        cmd.add_argument(
            "--piece-chars",
            type=int,
            metavar="N",
            help="spread longer texts over several rows",
        )

    stream_cmd = add_command("stream", _stream, "inbox", "output")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help="such as '1 minute'; default: run once"
    )

    plan_cmd = add_command("plan", _plan, "data")
    plan_cmd.add_argument("name", choices=PLANS, metavar="name")
    plan_cmd.add_argument(
        "--output", metavar="PATH", help="default: show the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("convolytics").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (InputError, OutputError) as error:
        print(f"convolytics: {error}", file=sys.stderr)
        return 1
    return 0
