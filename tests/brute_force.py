"""Single-machine reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from tests.jobs import JobRun


@dataclass
class PandasTrainTest:
    """Features and labels of the train and test splits, indexed and sorted by record id."""

    train: pd.DataFrame
    test: pd.DataFrame
    labels: pd.Series

    @classmethod
    def of(cls, df: pd.DataFrame) -> PandasTrainTest:
        df = df.set_index(df.columns[0]).sort_index()
        features = df.drop(columns=["split_name", df.columns[-1]]).astype(float)
        return cls(
            features[df.split_name == "train"],
            features[df.split_name == "test"],
            df.iloc[:, -1].astype(int),
        )

    @classmethod
    def stored(cls, run: JobRun, subdir: str = ".") -> PandasTrainTest:
        """Load a job's train and test outputs, asserting that they have the same columns and disjoint keys."""
        train = run.output(f"{subdir}/train")
        test = run.output(f"{subdir}/test")
        assert list(train.columns) == list(test.columns)
        assert set(train.iloc[:, 0]).isdisjoint(test.iloc[:, 0])
        combined_df = pd.concat(
            [train.assign(split_name="train"), test.assign(split_name="test")]
        )
        return cls.of(
            combined_df[[*train.columns[:-1], "split_name", train.columns[-1]]]
        )

    @property
    def train_labels(self) -> np.ndarray:
        return self.labels[self.train.index].to_numpy()

    @property
    def test_labels(self) -> np.ndarray:
        return self.labels[self.test.index].to_numpy()

    @property
    def majority_share(self) -> float:
        return np.bincount(self.test_labels).max() / len(self.test)

    def map(self, transform) -> PandasTrainTest:
        return PandasTrainTest(transform(self.train), transform(self.test), self.labels)

    def keep(self, features) -> PandasTrainTest:
        return self.map(lambda df: df[[name for name in df if name in features]])

    def filled(self) -> PandasTrainTest:
        return self.map(lambda df: df.fillna(self.train.mode().iloc[0]))

    def scaled(self, offset: pd.Series, scale: pd.Series) -> PandasTrainTest:
        return self.map(
            lambda df: (df - offset) / scale.where(self.train.nunique() > 1, np.inf)
        )

    def standardised(self) -> PandasTrainTest:
        return self.scaled(self.train.mean(), self.train.std(ddof=0))

    def minmax(self) -> PandasTrainTest:
        return self.scaled(self.train.min(), self.train.max() - self.train.min())

    def within_three_deviations(self) -> PandasTrainTest:
        return PandasTrainTest(
            self.train[(self.standardised().train.abs() < 3).all(axis=1)],
            self.test,
            self.labels,
        )


def assign_stratified_split(
    df: pd.DataFrame, key_col: str, target_col: str
) -> pd.DataFrame:
    """Assign a 70/30 train/test split within each class, and order the columns with the key first and target last."""
    df = df.sort_values(key_col)
    split = np.where(df.groupby(target_col).cumcount() % 10 < 7, "train", "test")
    return df.assign(split_name=split)[
        [key_col, *df.columns.drop([key_col, target_col]), "split_name", target_col]
    ]


def compute_distances(
    vector: np.ndarray, points: np.ndarray, metric: str
) -> np.ndarray:
    return np.linalg.norm(
        points - vector,
        {"manhattan": 1, "euclidean": 2, "chebyshev": np.inf}[metric],
        axis=1,
    )


def nearest(queries, points, k: int, metric: str = "euclidean") -> np.ndarray:
    """Return the indices of each query's ``k`` nearest neighbours in ``points``, breaking ties by lowest index."""
    points = np.ascontiguousarray(points)
    return np.array(
        [
            np.argsort(
                compute_distances(query, points, metric).round(9), kind="stable"
            )[:k].copy()
            for query in np.asarray(queries)
        ]
    )


def majority_vote(labels: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(row).argmax() for row in labels])


def naive_bayes(train, labels: np.ndarray, queries, variant: str) -> np.ndarray:
    return np.unique(labels)[
        np.argmax(naive_bayes_log_scores(train, labels, queries, variant), axis=0)
    ]


def naive_bayes_log_scores(
    train, labels: np.ndarray, queries, variant: str
) -> np.ndarray:
    """Return the unnormalised naive Bayes log posterior for each class and query."""
    train = np.asarray(train)
    queries = np.asarray(queries)
    log_scores = []
    for label in np.unique(labels):
        class_rows = train[labels == label]
        if variant == "gaussian":
            variance = class_rows.var(axis=0) + 1e-9 * train.var(axis=0).max()
            log_likelihoods = (
                -np.log(2 * np.pi * variance) / 2
                - (queries - class_rows.mean(axis=0)) ** 2 / variance / 2
            )
        elif variant == "multinomial":
            log_likelihoods = queries * np.log(
                (class_rows.sum(axis=0) + 1) / (class_rows.sum() + class_rows.shape[1])
            )
        else:
            feature_probs = ((class_rows > 0).sum(axis=0) + 1) / (len(class_rows) + 2)
            log_likelihoods = np.log(
                np.where(queries > 0, feature_probs, 1 - feature_probs)
            )
        log_scores.append(np.log(len(class_rows)) + log_likelihoods.sum(axis=1))
    return np.array(log_scores)


def confusion_counts(actual: np.ndarray, predicted: np.ndarray) -> dict[str, int]:
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: int(((actual == actual_label) & (predicted == predicted_label)).sum())
        for name, (actual_label, predicted_label) in cells.items()
    }


def scores(tp: int, fp: int, fn: int, tn: int) -> dict[str, float]:
    recall = tp / max(tp + fn, 1)
    precision = tp / max(tp + fp, 1)
    return {
        "accuracy": (tp + tn) / max(tp + fp + fn + tn, 1),
        "recall": recall,
        "precision": precision,
        "f1": 2 * recall * precision / (recall + precision or 1),
        "auc": (recall + tn / max(tn + fp, 1)) / 2,
    }


def weighted_f1(actual: np.ndarray, predicted: np.ndarray) -> float:
    return sum(
        (actual == label).mean()
        * scores(**confusion_counts(actual == label, predicted == label))["f1"]
        for label in set(actual)
    )


def select_best_index(values, min_improvement: float = 0.001) -> int:
    values, best_index = list(values), 0
    for index, value in enumerate(values):
        if round(value - values[best_index], 12) > min_improvement:
            best_index = index
    return best_index


def candidates(
    dataset: PandasTrainTest, multinomial: bool = True
) -> dict[str, dict[str, np.ndarray]]:
    """Return the test set predictions of each naive Bayes and k-NN candidate model."""
    variants = [
        "gaussian",
        *["multinomial"] * bool(multinomial and dataset.train.min().min() >= 0),
        "bernoulli",
    ]
    neighbour_labels = dataset.train_labels[nearest(dataset.test, dataset.train, 25)]
    return {
        "nb": {
            variant: naive_bayes(
                dataset.train, dataset.train_labels, dataset.test, variant
            )
            for variant in variants
        },
        "knn": {
            str(k): majority_vote(neighbour_labels[:, :k])
            for k in (1, 5, 10, 15, 20, 25)
        },
    }


def probe(
    dataset: PandasTrainTest, metric: str = "accuracy", multinomial: bool = True
) -> dict[str, dict]:
    """Return the best candidate and its metrics for each model family (naive Bayes and k-NN)."""
    best_by_model = {}
    for model_name, predictions in candidates(dataset, multinomial).items():
        rows = [
            {
                "winner": candidate,
                **scores(**confusion_counts(dataset.test_labels, predicted)),
            }
            for candidate, predicted in predictions.items()
        ]
        best_by_model[model_name] = rows[select_best_index(row[metric] for row in rows)]
    return best_by_model


def sum_by_period(
    readings_df: pd.DataFrame, freq: str, columns=("total",)
) -> dict[int, pd.DataFrame]:
    latest_df = readings_df.sort_values("reading_id").drop_duplicates(
        ["sensor_id", "slot_start"], keep="last"
    )
    return {
        sensor_id: sensor_df.groupby(sensor_df.slot_start.dt.floor(freq))[
            list(columns)
        ].sum()
        for sensor_id, sensor_df in latest_df.dropna(subset=list(columns)).groupby(
            "sensor_id"
        )
    }


def compute_moving_averages(
    readings_df: pd.DataFrame, columns=("total",)
) -> dict[int, tuple[pd.DataFrame, int]]:
    """Return each sensor's moving averages and the size of its training split."""
    moving_averages = {
        sensor_id: sums.rolling(15).sum().dropna() / 15
        for sensor_id, sums in sum_by_period(readings_df, "30min", columns).items()
    }
    return {
        sensor_id: (points, 9 * len(points) // 10)
        for sensor_id, points in moving_averages.items()
    }
