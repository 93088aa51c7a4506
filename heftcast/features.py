"""Label and feature definitions, and configuration for the current and legacy services."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

LABEL = "weight_pounds"

# Feature order is the tiebreaker in all rankings and the sort order of all feature listings.
FEATURES = (
    "is_male",
    "mother_age",
    "plurality",
    "gestation_weeks",
    "cigarette_use",
    "alcohol_use",
)
SUBSTANCE_USE_FEATURES = ("cigarette_use", "alcohol_use")
FLAG_FEATURES = ("is_male", *SUBSTANCE_USE_FEATURES)

TRAIN = "TRAIN"
VALIDATE = "VALIDATE"
TEST = "TEST"

# Candidate models in a training run. Ties are resolved in favor of the first.
COMBINED, AUTOMATIC = "combined", "automatic"
CANDIDATE_MODELS = (COMBINED, AUTOMATIC)


@dataclass(frozen=True)
class ServiceGeneration:
    """Settings that differ between the current service and the legacy one running alongside it.

    Attributes:
        name: Value of the `app` column in requests from this generation's form.
        after_year: Exclusive lower bound on the birth year of training data.
        renamed: Mapping from feature name to training table column name, where they differ.
        split_column: Training table column that contains TRAIN, VALIDATE or TEST.
        keeps_rare_pluralities: If true, unmapped plurality values are cast to string;
            otherwise they become null.
        form_limits: Inclusive (min, max) bounds for each numeric form field.
    """

    name: str
    after_year: int
    renamed: Mapping[str, str]
    split_column: str
    keeps_rare_pluralities: bool
    form_limits: Mapping[str, tuple[int, int]]

    def column(self, feature: str) -> str:
        """Return the training table column name for a feature."""
        return self.renamed.get(feature, feature)

    @property
    def feature_columns(self) -> list[str]:
        """Feature column names in the training table, in `FEATURES` order."""
        return [self.column(feature) for feature in FEATURES]


CURRENT = ServiceGeneration(
    name="current",
    after_year=2000,
    renamed={
        "plurality": "plurality_category",
        "cigarette_use": "cigarette_use_str",
        "alcohol_use": "alcohol_use_str",
    },
    split_column="data_split",
    keeps_rare_pluralities=True,
    form_limits={
        "mother_age": (12, 60),
        "plurality": (1, 5),
        "gestation_weeks": (20, 45),
    },
)

LEGACY = ServiceGeneration(
    name="legacy",
    after_year=2003,
    renamed={},
    split_column="splits",
    keeps_rare_pluralities=False,
    form_limits={
        "mother_age": (10, 100),
        "plurality": (1, 4),
        "gestation_weeks": (10, 50),
    },
)
