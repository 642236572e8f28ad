"""Single-machine reference implementations of the statistics and loads: dense matrices, all pairs, sequential batches."""

import hashlib
import math
from collections import defaultdict

import numpy as np

SPEND_PREDICTORS = "purchase_frequency avg_order_value unique_products recency tenure country total_quantity".split()
HIGH_VALUE_PREDICTORS = "purchase_frequency recency tenure unique_products avg_quantity_per_order country".split()

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(600)


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def column_array(rows, name):
    return np.array([float(row[name]) for row in rows])


def t_p_value(t, df):
    """Return the two-sided p-value by integrating the t density, a power of the cosine of atan(t / sqrt(df))."""
    angle = min(math.atan(abs(t) / math.sqrt(df)), 40 / math.sqrt(df))
    area = angle / 2 * _WEIGHTS @ np.cos(angle * (_NODES + 1) / 2) ** (df - 1)
    return max(
        1
        - 2
        * area
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi),
        0.0,
    )


def t_critical_value(df, confidence=0.95):
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_p_value(middle, df) > 1 - confidence else (low, middle)
        )
    return low


def upper_fence(values):
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return q3 + 1.5 * (q3 - q1)


def welch_test(orders):
    quantities = column_array(orders, "quantity")
    amounts = column_array(orders, "total_amount")
    median = np.median(quantities)
    high = amounts[quantities > median]
    low = amounts[quantities <= median]
    result = {"median_quantity": median, "n_high": len(high), "n_low": len(low)}
    result |= {"mean_high": high.mean() if len(high) else None, "mean_low": low.mean()}
    if min(len(high), len(low)) < 2 or np.ptp(high) == np.ptp(low) == 0:
        return result | dict.fromkeys(
            ["t_statistic", "df", "p_value", "ci_low", "ci_high"]
        )
    a = high.var(ddof=1) / len(high)
    b = low.var(ddof=1) / len(low)
    mean_diff = high.mean() - low.mean()
    std_error = math.sqrt(a + b)
    df = (a + b) ** 2 / (a**2 / (len(high) - 1) + b**2 / (len(low) - 1))
    margin = t_critical_value(df) * std_error
    result |= {
        "t_statistic": mean_diff / std_error,
        "df": df,
        "p_value": t_p_value(mean_diff / std_error, df),
    }
    return result | {"ci_low": mean_diff - margin, "ci_high": mean_diff + margin}


class DenseModel:
    """A design matrix with a column for every term that is linearly independent of the earlier ones."""

    def __init__(self, rows, target, predictors, countries=None):
        if countries is None and len({row.get("country") for row in rows} - {None}) < 2:
            predictors = [name for name in predictors if name != "country"]
        self.predictors = predictors
        self.rows = [
            row for row in rows if all(row[name] is not None for name in predictors)
        ]
        self.countries = countries or sorted(
            {row["country"] for row in self.rows if "country" in predictors}
        )
        self.terms = ["(Intercept)"]
        for name in predictors:
            self.terms += (
                [name + country for country in self.countries[1:]]
                if name == "country"
                else [name]
            )
        design = np.array([self.encode(row) for row in self.rows])
        normalized = design / np.maximum(np.linalg.norm(design, axis=0), 1e-300)
        self.kept = []
        for index in range(len(self.terms)):
            if np.linalg.matrix_rank(
                normalized[:, [*self.kept, index]], tol=1e-9
            ) > len(self.kept):
                self.kept.append(index)
        self.x, self.y = design[:, self.kept], column_array(self.rows, target)

    def encode(self, row):
        values = [1.0]
        for name in self.predictors:
            values += (
                [row[name] == country for country in self.countries[1:]]
                if name == "country"
                else [row[name]]
            )
        return np.array(values, dtype=float)

    def table(self, p_value):
        stat_columns = ["estimate", "std_error", "statistic", "p_value"]
        rows = [{"term": term, **dict.fromkeys(stat_columns)} for term in self.terms]
        for index, estimate, se in zip(self.kept, self.estimates, self.errors):
            rows[index]["estimate"] = estimate
            if not math.isnan(se):
                rows[index] |= {
                    "std_error": se,
                    "statistic": estimate / se,
                    "p_value": p_value(estimate / se),
                }
        return rows


class LeastSquares(DenseModel):
    def __init__(
        self, rows, target="total_spend", predictors=SPEND_PREDICTORS, countries=None
    ):
        super().__init__(rows, target, predictors, countries)
        q, r = np.linalg.qr(self.x)
        self.estimates = np.linalg.solve(r, q.T @ self.y)
        self.residuals = self.y - self.x @ self.estimates
        self.leverages = (q * q).sum(axis=1)
        self.df = len(self.y) - len(self.kept)
        self.spread = (
            math.sqrt(self.residuals @ self.residuals / self.df)
            if self.df
            else math.nan
        )
        self.errors = self.spread * np.linalg.norm(np.linalg.inv(r), axis=1)
        self.rmse = math.sqrt(np.mean(self.residuals**2))
        self.r_squared = 1 - self.rmse**2 / self.y.var() if np.ptp(self.y) else None

    def coefficients(self):
        return self.table(lambda t: t_p_value(t, self.df))

    def metrics(self):
        n, r2 = len(self.y), self.r_squared
        return {
            "r_squared": r2,
            "adj_r_squared": 1 - (1 - r2) * (n - 1) / self.df,
            "rmse": self.rmse,
            "f_statistic": r2 / (len(self.kept) - 1) / ((1 - r2) / self.df),
            "n_obs": float(n),
        }

    def diagnostics(self):
        return [
            {
                "customer_id": row["customer_id"],
                "fitted": actual - residual,
                "residual": residual,
                "leverage": h,
                "std_residual": (
                    residual / (self.spread * math.sqrt(1 - h))
                    if h <= 0.999999
                    else None
                ),
            }
            for row, actual, residual, h in zip(
                self.rows, self.y, self.residuals, self.leverages
            )
        ]


class Logistic(DenseModel):
    def __init__(
        self, rows, target="high_value_customer", predictors=HIGH_VALUE_PREDICTORS
    ):
        super().__init__(rows, target, predictors)
        self.estimates = np.zeros(len(self.kept))
        for _ in range(24):
            p = _expit(self.x @ self.estimates)
            cov_factor = np.linalg.pinv(self.x * np.sqrt(p * (1 - p))[:, None])
            step = cov_factor @ cov_factor.T @ self.x.T @ (self.y - p)
            self.estimates += step
        self.errors = np.linalg.norm(cov_factor, axis=1)
        self.has_maximum = np.abs(step).max() < 1e-7

    def coefficients(self):
        return self.table(lambda z: math.erfc(abs(z) / math.sqrt(2)))

    def probability(self, row):
        is_unseen_country = (
            "country" in self.predictors and row["country"] not in self.countries
        )
        if is_unseen_country or any(row[name] is None for name in self.predictors):
            return None
        return float(_expit(math.fsum(self.encode(row)[self.kept] * self.estimates)))

    def quality(self, rows):
        scored = [
            (p, row["high_value_customer"])
            for row in rows
            if (p := self.probability(row)) is not None
        ]
        positives, negatives = (
            np.array([p for p, actual in scored if actual == label]) for label in (1, 0)
        )
        return {
            "accuracy": float(np.mean([(p >= 0.5) == actual for p, actual in scored])),
            "sensitivity": float(np.mean(positives >= 0.5)),
            "specificity": float(np.mean(negatives < 0.5)),
            "auc": float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)),
        }


def shuffled(customers):
    return sorted(
        customers,
        key=lambda row: hashlib.md5(f"42:{row['customer_id']}".encode()).hexdigest(),
    )


def train_test_split(customers):
    ordered = shuffled(customers)
    train_size = 7 * len(customers) // 10
    return ordered[:train_size], ordered[train_size:]


def load_batches_sequentially(stored, accepted):
    """Return the stored orders after loading the batches of accepted orders in date order."""
    orders = {row["order_id"]: row for row in stored}
    for (batch_date,), batch in sorted(group_rows(accepted, "batch_date").items()):
        orders = {
            order_id: row
            for order_id, row in orders.items()
            if row["order_date"] != batch_date
        }
        orders |= {
            row["order_id"]: {k: v for k, v in row.items() if k != "batch_date"}
            for row in batch
        }
    return list(orders.values())


def _expit(eta):
    return np.exp(-np.logaddexp(0, -eta))
