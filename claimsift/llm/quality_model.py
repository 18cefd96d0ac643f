"""Score text quality with a two-layer neural network over pooled word vectors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from claimsift.functions.draws import SEED, random_bits
from claimsift.llm.calibration import fit_sigmoid, sigmoid
from claimsift.llm.frames import Columns, annotate
from claimsift.llm.word_vectors import WordVectors, fit_word_vectors
from claimsift.sources.scratch import materialize

# One fold is held out from training for temperature scaling.
_CALIBRATION_FOLDS = 5
_TEMPERATURE_RANGE = (0.2, 20.0)

# Minimum standard deviation, so that scaling does not amplify near-constant features.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class TrainingSettings:
    """Network hyperparameters. Training uses at most ``max_examples`` labelled documents."""

    max_examples: int = 20_000
    hidden_units: int = 32
    steps: int = 1_500
    batch_size: int = 128
    learning_rate: float = 0.003
    weight_decay: float = 0.001
    seed: int = SEED


@dataclass(frozen=True)
class Network:
    """MLP with standardised inputs, a ReLU layer and one logit. The last weight rows are biases."""

    mean: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    output_weights: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and logits."""
        inputs = _add_bias_column((features - self.mean) / self.spread)
        hidden = _add_bias_column(np.maximum(inputs @ self.hidden_weights, 0))
        return inputs, hidden, hidden @ self.output_weights

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(features)[-1] / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to both layers' weights."""
        inputs, hidden, logits = self.forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights[:-1]) * (
            hidden[:, :-1] > 0
        )
        return inputs.T @ hidden_errors, hidden.T @ errors


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network used for scoring. Model size depends on settings, not corpus size."""

    vectors: WordVectors
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit word vectors on all ``docs``, and train the network on those labelled 0 or 1.

    Examples are downsampled to ``settings.max_examples`` by a hash of their id. Null ids, non-binary
    labels and ids with conflicting labels are dropped, and labels are deduplicated. With no
    training examples, every score is 0.5.
    """
    vectors = fit_word_vectors(docs, seed=settings.seed, text_column=text_column)
    labelled = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    labelled = (
        labelled.dropna()
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    permuted = labelled.filter("label IN (0, 1)").orderBy(
        random_bits(settings.seed, "example", "id")
    )
    sampled = materialize(permuted.limit(settings.max_examples))
    texts = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(broadcast(sampled), "id")
    )

    def extract_features(texts: pa.Array) -> Columns:
        features = vectors.pool(texts).ravel()
        return {
            "features": pa.FixedSizeListArray.from_arrays(features, vectors.n_features)
        }

    pooled = annotate(texts, ["text"], extract_features, "features array<double>")
    # Assign folds by text hash, so duplicates of a training text cannot leak into the holdout set.
    fold_hash = random_bits(settings.seed, "fold", "text").alias("draw")
    examples_df = materialize(pooled.select(fold_hash, "label", "features"))
    examples = (
        examples_df.orderBy("draw", "label").limit(settings.max_examples).toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features, targets = (
        features.reshape(-1, vectors.n_features),
        examples["label"].to_numpy(),
    )
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    network = train_network(features[~is_holdout], targets[~is_holdout], settings)
    return QualityModel(
        vectors, calibrate(network, features[is_holdout], targets[is_holdout])
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Existing columns with those names are replaced. Only the text is read, without truncation, so
    duplicate texts get the same score. Null, empty and blank texts share one score. Empty input
    returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        # Round off floating-point noise in the matrix product, which varies with how rows are batched.
        scores = model_bc.value.network.probabilities(
            model_bc.value.vectors.pool(texts)
        ).round(9)
        return {"score": scores, "predicted": scores >= threshold}

    return annotate(docs, [text_column], score_batch, "score double, predicted int")


def train_network(
    features: np.ndarray, labels: np.ndarray, settings: TrainingSettings
) -> Network:
    """Minimise log loss with Adam (Kingma and Ba, 2015) on random mini-batches."""
    rng = np.random.default_rng(settings.seed)
    n_rows, n_features = features.shape
    layers = (
        rng.normal(0, n_features**-0.5, (n_features + 1, settings.hidden_units)),
        np.zeros(settings.hidden_units + 1),
    )
    if n_rows == 0:
        return Network(np.zeros(n_features), np.ones(n_features), *layers)
    network = Network(
        features.mean(axis=0), np.maximum(features.std(axis=0), _MIN_SPREAD), *layers
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in layers]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(n_rows, size=settings.batch_size)
        step_size = settings.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        gradients = network.gradients(features[batch_indices], labels[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            gradient += settings.weight_decay * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def calibrate(network: Network, features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the temperature that minimises holdout log loss, if both classes are present."""
    if len(np.unique(labels)) < 2:
        return network
    logits = network.forward(features)[-1]
    slope, _ = fit_sigmoid(logits, labels, np.ones(len(labels)), with_intercept=False)
    return replace(
        network, temperature=float(np.clip(1 / max(slope, 1e-9), *_TEMPERATURE_RANGE))
    )


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
