"""Model registry that stores model versions, stages and events in small tables."""

import dataclasses
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnmill.models.classifier import Classifier
from churnmill.models.saved import Model, load_model
from churnmill.models.trees import Split, Tree
from churnmill.operators.events import (
    STAGE_CHANGED,
    STAGE_REQUESTED,
    STAGES,
    parse_events,
)
from churnmill.operators.frames import collect_bounded, create_small_dataframe
from churnmill.sources import files
from churnmill.sources.dataset import table_path
from churnmill.sources.folders import NumberedFolders

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES

# These tables hold model metadata and do not grow with the customer data.
MAX_VERSIONS = 100_000
MAX_PARAMETERS = 2_000_000

VERSION_SCHEMA = (
    "model_id bigint, model_name string, model_version bigint, stage string, model_family string, "
    "intercept double, description string, signature array<string>, demographic_vars string, "
    "artifacts array<string>, run_id string, db_table string, model_path string, label string"
)
WEIGHT_SCHEMA = "model_id bigint, feature string, weight double"
NODE_SCHEMA = (
    "model_id bigint, tree_no bigint, node_no bigint, feature string, threshold double, "
    "left_node bigint, right_node bigint, leaf_value double"
)
EVENT_SCHEMA = "event_id bigint, sent_at timestamp_ntz, event_message string"


@dataclass(frozen=True)
class ModelVersion:
    """A row of the versions table. ``db_table``, ``label`` and ``demographic_vars`` configure model validation."""

    model_id: int
    model_name: str
    model_version: int
    stage: str = UNSTAGED
    model_family: str | None = None
    intercept: float = 0.0
    description: str | None = None
    signature: Sequence[str] | None = None
    demographic_vars: str | None = None
    artifacts: Sequence[str] | None = None
    run_id: str | None = None
    db_table: str | None = None
    model_path: str | None = None
    label: str | None = None

    def slice_columns(self, features: Iterable[str]) -> list[str] | None:
        """Return the features listed in ``demographic_vars``, or None if it is unset or names an unknown feature."""
        if self.demographic_vars is None:
            return None
        feature_lookup = {name.lower(): name for name in features}
        columns = [
            feature_lookup.get(name)
            for name in self.demographic_vars.lower().split(",")
        ]
        return None if None in columns else columns


class ModelRegistry:
    """A registry backed by a read-only ``history_dir``, with subsequent changes stored in ``folder``.

    ``history_dir`` contains the tables ``model_versions``, ``model_weights`` and ``model_nodes``. Newly registered
    versions point to a saved model. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_dir: str | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self._history_dir = history_dir
        self._folder = folder
        self._versions: list[ModelVersion] | None = None

    def versions(self) -> list[ModelVersion]:
        """Return all versions, sorted by ``model_id``."""
        if self._versions is None:
            if self._folder and (snapshots := self._store("versions").complete()):
                versions_df = self._store("versions").read(snapshots[-1:])
            else:
                versions_df = self._history("model_versions", VERSION_SCHEMA)
            versions = (
                ModelVersion(*row)
                for row in collect_bounded(versions_df, MAX_VERSIONS, "model versions")
            )
            self._versions = sorted(versions, key=lambda version: version.model_id)
        return self._versions

    def refresh(self) -> None:
        """Invalidate the version cache so the next read picks up changes from other jobs."""
        self._versions = None

    def versions_table(
        self, versions: Iterable[ModelVersion] | None = None
    ) -> DataFrame:
        """Return the given versions as a DataFrame, defaulting to all versions."""
        selected = self.versions() if versions is None else versions
        return create_small_dataframe(
            self.spark, map(dataclasses.astuple, selected), VERSION_SCHEMA
        )

    def find(
        self, model_name: str, stage: str | None = None, number: int | None = None
    ) -> ModelVersion:
        """Return the latest version of a model, optionally filtered by ``stage`` and version ``number``."""
        matching = [
            version
            for version in self.versions()
            if version.model_name == model_name
            and stage in (None, version.stage)
            and number in (None, version.model_version)
        ]
        if not matching:
            raise LookupError(
                f"model {model_name} has no version that matches stage={stage}, number={number}"
            )
        return max(matching, key=lambda version: version.model_version)

    def load(
        self, model_name: str, stage: str | None = None, number: int | None = None
    ) -> Model:
        """Load the model for the version returned by ``find``."""
        return self.models([self.find(model_name, stage, number)])[0]

    def by_stage(self, model_name: str, *stages: str) -> dict[str, Model]:
        """Load the latest version of a model in each of the given stages."""
        return dict(
            zip(
                stages,
                self.models([self.find(model_name, stage) for stage in stages]),
                strict=True,
            )
        )

    def models(self, versions: Sequence[ModelVersion]) -> list[Model]:
        """Load the model for each version, raising ``LookupError`` if any is unavailable."""
        available = self._available(versions)
        for version in versions:
            if version.model_id not in available:
                raise LookupError(
                    f"version {version.model_version} of {version.model_name} has no usable parameters"
                )
        return [available[version.model_id] for version in versions]

    def runnable(
        self, versions: Sequence[ModelVersion], features: Iterable[str]
    ) -> dict[int, Model]:
        """Return the loadable models whose inputs are all in ``features``, keyed by ``model_id``."""
        feature_set = set(features)
        available = self._available(versions)
        return {
            model_id: model
            for model_id, model in available.items()
            if feature_set.issuperset(model.inputs)
        }

    def register(
        self, model_name: str, run_id: str, **extra_fields: object
    ) -> ModelVersion:
        """Register a run as the model's next version, or return its existing version if already registered."""
        versions = self.versions()
        model_versions = [
            version for version in versions if version.model_name == model_name
        ]
        for version in model_versions:
            if version.run_id == run_id:
                return version
        model_id = max((version.model_id for version in versions), default=0) + 1
        number = (
            max((version.model_version for version in model_versions), default=0) + 1
        )
        new_version = ModelVersion(
            model_id, model_name, number, run_id=run_id, **extra_fields
        )
        self._save([*versions, new_version])
        return new_version

    def request_staging(self, version: ModelVersion, comment: str) -> str:
        """Record a request to move a version to Staging and archive the existing ones. Return the event message."""
        message = _message(
            STAGE_REQUESTED,
            version,
            to_stage=STAGING,
            archive_existing_versions=True,
            comment=comment,
        )
        self._send([message])
        return message

    def move(self, transitions: Sequence[tuple[ModelVersion, str]]) -> None:
        """Apply stage transitions in order, archiving other versions of the same model in each target stage."""
        versions_by_id = {version.model_id: version for version in self.versions()}
        messages = []
        for requested, stage in transitions:
            for version in list(versions_by_id.values()):
                superseded = (version.model_name, version.stage) == (
                    requested.model_name,
                    stage,
                )
                target = (
                    stage
                    if version.model_id == requested.model_id
                    else ARCHIVED if superseded else version.stage
                )
                if target != version.stage:
                    versions_by_id[version.model_id] = dataclasses.replace(
                        version, stage=target
                    )
                    messages.append(
                        _message(
                            STAGE_CHANGED,
                            version,
                            from_stage=version.stage,
                            to_stage=target,
                        )
                    )
        if messages:
            # Write events first for at-least-once delivery: after a crash between these steps, a retry resends them.
            self._send(messages)
            self._save(list(versions_by_id.values()))

    def events(self) -> DataFrame:
        """Return the events emitted by changes to this registry."""
        batches = self._store("events").complete()
        return (
            self._store("events").read(batches)
            if batches
            else create_small_dataframe(self.spark, [], EVENT_SCHEMA)
        )

    def open_requests(self) -> DataFrame:
        """Return the events for versions that are still unstaged."""
        unstaged_df = self.versions_table(
            version for version in self.versions() if version.stage == UNSTAGED
        )
        events_df = self.events()
        return (
            parse_events(events_df, unstaged_df)
            .filter("model_id IS NOT NULL")
            .select(*events_df.columns)
        )

    def _history(self, name: str, schema: str) -> DataFrame:
        if self._history_dir is None:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            table_path(self._history_dir, name)
        )

    def _store(self, name: str) -> NumberedFolders:
        if self._folder is None:
            raise ValueError(
                "this registry has no folder for changes and can only be read"
            )
        return NumberedFolders(self.spark, files.join(self._folder, name), "change")

    def _save(self, versions: list[ModelVersion]) -> None:
        store = self._store("versions")
        store.commit(self.versions_table(versions), store.unused_number())
        self._versions = versions

    def _send(self, messages: Sequence[str]) -> None:
        store = self._store("events")
        now = datetime.now(UTC).replace(tzinfo=None)
        first_id = uuid.uuid4().int >> 66
        events = [
            (event_id, now, message)
            for event_id, message in enumerate(messages, first_id)
        ]
        store.commit(
            create_small_dataframe(self.spark, events, EVENT_SCHEMA),
            store.unused_number(),
        )

    def _available(self, versions: Sequence[ModelVersion]) -> dict[int, Model]:
        """Load saved models or rebuild them from the history tables, skipping any with missing or invalid data."""
        parameters = self._parameters(
            [version.model_id for version in versions if not version.model_path]
        )
        models = {
            version.model_id: self._saved(version.model_path)
            or _classifier_from_rows(version, parameters[version.model_id])
            for version in versions
        }
        return {model_id: model for model_id, model in models.items() if model}

    def _saved(self, model_path: str | None) -> Model | None:
        try:
            return load_model(self.spark, model_path) if model_path else None
        except (KeyError, TypeError, ValueError):
            return None

    def _parameters(self, model_ids: list[int]) -> dict[int, list[Row]]:
        rows_by_model = defaultdict(list)
        if model_ids:
            weights = self._history("model_weights", WEIGHT_SCHEMA)
            nodes = self._history("model_nodes", NODE_SCHEMA)
            params_df = weights.unionByName(nodes, allowMissingColumns=True).filter(
                F.col("model_id").isin(model_ids)
            )
            for row in collect_bounded(params_df, MAX_PARAMETERS, "model parameters"):
                rows_by_model[row.model_id].append(row)
        return rows_by_model


def _classifier_from_rows(
    version: ModelVersion, rows: Sequence[Row]
) -> Classifier | None:
    """Build a classifier from weight and node rows. Return None if there are no rows or a tree is malformed."""
    nodes = {(row.tree_no, row.node_no): row for row in rows if row.tree_no is not None}

    def build_tree(tree_no: int, node_no: int) -> Tree:
        node = nodes[tree_no, node_no]
        if node.left_node == -1:
            return node.leaf_value
        return Split(
            node.feature,
            node.threshold,
            build_tree(tree_no, node.left_node),
            build_tree(tree_no, node.right_node),
        )

    try:
        trees = [
            build_tree(tree_no, 0)
            for tree_no in sorted({tree_no for tree_no, _ in nodes})
        ]
    except (KeyError, RecursionError):
        return None
    weights = dict(
        sorted((row.feature, row.weight) for row in rows if row.tree_no is None)
    )
    signature = [name for name in version.signature or () if name is not None]
    return Classifier(signature, version.intercept, weights, trees) if rows else None


def _message(event: str, version: ModelVersion, **extra_fields: object) -> str:
    version_fields = {
        "model_name": version.model_name,
        "version": str(version.model_version),
    }
    return json.dumps({"event": event, **version_fields, **extra_fields})
