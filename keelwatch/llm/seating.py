"""Gibbs sampling for a Pitman-Yor process in its Chinese restaurant process representation.

Predictions depend on the seating arrangement only through each dish's table count, so those counts are the sampler
state. With discount d and strength s, a restaurant with c customers at t tables per dish and T tables in total has
probability (Teh, 2006)

    constant * d ** T * Gamma(s / d + T) * product over dishes of Stirling(c, t) * parent(dish) ** t.

The dishes are conditionally independent given an auxiliary variable x ~ Gamma(s / d + T). One Gibbs step therefore
resamples all table counts at once, each with weights Stirling(c, t) * (d * x * parent(dish)) ** t.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Weights are computed exactly up to this many customers. Above it, a saddle-point approximation gives the mean and
# variance.
LISTED_CUSTOMERS = 512


@dataclass(frozen=True)
class PitmanYor:
    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its counts and its restaurant's totals."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables, rng: np.random.Generator) -> np.ndarray:
        """Sample the auxiliary variable x for each restaurant and return d * x."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. `table_weight` is its restaurant's d * x times its parent probability."""
        tables = np.minimum(customers, 1)
        pending = np.flatnonzero(customers > 1)
        max_customers = 2
        while max_customers <= LISTED_CUSTOMERS:
            in_range = customers[pending] <= max_customers
            dishes = pending[in_range]
            pending = pending[~in_range]
            log_weights = self._log_stirling[1 : max_customers + 1, customers[dishes]]
            log_weights += np.arange(1, max_customers + 1)[:, None] * np.log(
                table_weight[dishes]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
            max_customers *= 2
        tables[pending] = self._draw_crowded(
            customers[pending], table_weight[pending], rng
        )
        return tables

    def _draw_crowded(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts for dishes with many customers.

        The weights are the coefficients of exp(table_weight * (1 - (1 - z) ** d) / d), whose saddle point z is found
        by bisection.
        """
        d = self.discount
        low = np.full(len(customers), -50.0)
        high = np.full(len(customers), 700.0)
        for _ in range(40):
            log_odds = (low + high) / 2
            z = 1 / (1 + np.exp(-log_odds))
            one_minus_z = 1 / (1 + np.exp(log_odds))
            is_above_root = table_weight * z * one_minus_z ** (d - 1) > customers
            low = np.where(is_above_root, low, log_odds)
            high = np.where(is_above_root, log_odds, high)
        mean = table_weight * (1 - one_minus_z**d) / d
        success_prob = np.clip(customers * one_minus_z / (1 - d * z) / mean, 1e-6, 1)
        trials = np.ceil(mean / success_prob).astype(np.int64)
        return np.minimum(1 + rng.binomial(trials, mean / trials), customers)

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Log generalized Stirling numbers (total weight of all seating arrangements), indexed by [tables, customers]."""
        log_stirling = np.full((LISTED_CUSTOMERS + 1, LISTED_CUSTOMERS + 1), -np.inf)
        log_stirling[0, 0] = 0
        for customers in range(LISTED_CUSTOMERS):
            tables = np.arange(1, customers + 1)
            existing_table_term = log_stirling[tables, customers] + np.log(
                customers - self.discount * tables
            )
            log_stirling[tables, customers + 1] = np.logaddexp(
                log_stirling[tables - 1, customers], existing_table_term
            )
            log_stirling[customers + 1, customers + 1] = 0
        return log_stirling
