"""Clustering a table with the algorithm that the settings name."""

import logging
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmill.functions import sql
from segmill.operators.centres import Centres
from segmill.operators.coding import FeatureSettings, featurize
from segmill.operators.em import (
    MIXTURE_STOPPING,
    MixtureFit,
    fit_diagonal_mixture,
    fit_mixture,
)
from segmill.operators.kmeans import KMEANS_STOPPING, fit_kmeans
from segmill.operators.manifest import Manifest
from segmill.operators.mixture import DiagonalMixture, Mixture
from segmill.operators.points import Stopping
from segmill.operators.reduction import PrincipalAxes
from segmill.operators.roles import ColumnRoles

log = logging.getLogger(__name__)

ALGORITHMS = ("GMM", "KMeans")
COVARIANCES = ("full", "diagonal")
LEAST_K = 2

_MODEL_CLASSES = {kind.__name__: kind for kind in (Centres, Mixture, DiagonalMixture)}


class CollapseWarning(UserWarning):
    """A fitted mixture does not tell its rows apart."""


@dataclass(frozen=True)
class ModelSettings:
    """What to fit. Bad values are refused on construction, before any cluster time is spent.

    ``principal_components`` fits on that many leading components instead of on all slots.
    ``sample_share`` learns the model from a random share of the rows; all rows are still assigned.
    ``stopping`` replaces the algorithm's own rule. A mixture with a ``diagonal`` ``covariance`` treats
    the slots as independent, and so can hold vocabularies that are far too large for a ``full`` one.
    """

    algorithm: str = "GMM"
    k: int = 10
    seed: int = 3
    principal_components: int | None = None
    sample_share: float = 1.0
    stopping: Stopping | None = None
    covariance: str = "full"

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"algorithm must be one of {', '.join(ALGORITHMS)}, not {self.algorithm!r}"
            )
        if self.covariance not in COVARIANCES:
            raise ValueError(
                f"covariance must be one of {', '.join(COVARIANCES)}, not {self.covariance!r}"
            )
        if not isinstance(self.k, int) or not LEAST_K <= self.k < 2**31:
            raise ValueError(
                f"k must be a 32-bit whole number of at least {LEAST_K}, not {self.k!r}"
            )
        if not isinstance(self.seed, int) or not -(2**63) <= self.seed < 2**63:
            raise ValueError(f"seed must be a 64-bit whole number, not {self.seed!r}")
        if self.principal_components is not None and self.principal_components < 1:
            raise ValueError(
                f"principal_components must be positive, not {self.principal_components!r}"
            )
        if not 0 < self.sample_share <= 1:
            raise ValueError(
                f"sample_share must be above 0 and at most 1, not {self.sample_share!r}"
            )

    def sample_of(self, rows: DataFrame) -> DataFrame:
        """The rows to learn from. A sample with fewer than ``k`` rows is refused."""
        if self.sample_share == 1:
            return rows
        sample = rows.sample(fraction=self.sample_share, seed=self.seed)
        if len(sample.select().take(self.k)) < self.k:
            raise ValueError(
                f"a sample_share of {self.sample_share} leaves fewer than {self.k} rows"
            )
        return sample


@dataclass(frozen=True)
class ClusterModel:
    """Fitted clusters, the ``axes``, if any, that narrow the vectors first, and the fitted rows of each cluster."""

    clusters: Centres | Mixture | DiagonalMixture
    axes: PrincipalAxes | None = None
    cluster_rows: tuple[int, ...] = ()

    @classmethod
    def fit(cls, features: DataFrame, settings: ModelSettings) -> "ClusterModel":
        """Fit all slots of a feature table. Warns with :class:`CollapseWarning` if a mixture comes out useless.

        A model that would be too large to broadcast is refused before any row is read.
        """
        features = settings.sample_of(features)
        axes = None
        if settings.principal_components:
            axes = PrincipalAxes.fit(features, settings.principal_components)
            features = axes.project(features)
        if settings.algorithm == "KMeans":
            fit = fit_kmeans(
                features,
                settings.k,
                settings.seed,
                settings.stopping or KMEANS_STOPPING,
            )
            log.info(
                "k-means ended after %d iterations with clusters of %s rows",
                fit.iterations,
                fit.cluster_rows,
            )
            return cls(fit.centres, axes, fit.cluster_rows)
        fit_components = (
            fit_mixture if settings.covariance == "full" else fit_diagonal_mixture
        )
        fit = fit_components(
            features, settings.k, settings.seed, settings.stopping or MIXTURE_STOPPING
        )
        log.info(
            "the mixture ended after %d iterations with clusters of %s rows",
            fit.iterations,
            fit.cluster_rows,
        )
        warn_if_collapsed(fit)
        return cls(fit.mixture, axes, fit.cluster_rows)

    @classmethod
    def from_document(cls, document: dict) -> "ClusterModel":
        """Rebuild a model from :meth:`to_document`."""
        axes = document["axes"] and PrincipalAxes.from_document(document["axes"])
        return cls(
            _MODEL_CLASSES[document["kind"]].from_document(document["clusters"]),
            axes,
            tuple(document["cluster_rows"]),
        )

    def to_document(self) -> dict:
        """The model, ready to be stored as JSON."""
        return {
            "kind": type(self.clusters).__name__,
            "clusters": self.clusters.to_document(),
            "axes": self.axes and self.axes.to_document(),
            "cluster_rows": self.cluster_rows,
        }

    @property
    def has_coded_centres(self) -> bool:
        """Whether the clusters are k-means centres over the feature vectors as they are."""
        return isinstance(self.clusters, Centres) and not self.axes

    def assign(
        self, features: DataFrame, prediction: str = "prediction", **measures: str
    ) -> DataFrame:
        """Add each row's cluster to a feature table; ``measures`` name the further columns the clusters offer."""
        features = self.axes.project(features) if self.axes else features
        return self.clusters.assign(
            features, Manifest.of(features).vector, prediction, **measures
        )

    def result(
        self, features: DataFrame, roles: ColumnRoles | None = None
    ) -> DataFrame:
        """The readable columns of a feature table, with numbers neither imputed nor scaled, and the cluster."""
        readable = (roles or Manifest.of(features).roles).result_columns
        working = sql.make_unique_name("prediction", features.columns)
        prediction = f"{working} AS {sql.make_unique_name('prediction', readable)}"
        return self.assign(features, working).selectExpr(
            *map(sql.quoted, readable), prediction
        )


def warn_if_collapsed(fit: MixtureFit) -> None:
    """Issue a :class:`CollapseWarning` if the fit's clusters are not worth exporting."""
    if fit.collapse:
        advice = "try principal_components or k-means"
        warnings.warn(
            f"the mixture has collapsed: {fit.collapse}; {advice}",
            CollapseWarning,
            stacklevel=3,
        )


def cluster_features(
    features: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit a feature table and return every row, in readable form, with its cluster."""
    return ClusterModel.fit(features, settings).result(features)


def cluster_table(
    rows: DataFrame,
    model: ModelSettings = ModelSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Code and cluster any flat table, with no files and no column list."""
    return cluster_features(featurize(rows, features), model)
