"""Labels for the user attributes denormalized onto every event."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MALE_CODE = 1


@dataclass(frozen=True)
class AgeGroups:
    """Age groups. ``bounds`` holds the inclusive lower bound of each group except the youngest."""

    # Dashboard age groups: children, teenagers, young adults, adults, seniors.
    bounds: tuple[int, ...] = (14, 21, 35, 60)
    labels: tuple[str, ...] = ("дети", "подростки", "молодежь", "взрослые", "пожилые")

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("age groups need one more label than bounds")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("age bounds must rise")

    def label(self, age: Column) -> Column:
        """Return the age group label, or null if the age is null."""
        age_group = F.when(age.isNull(), None)
        for bound, label in zip(self.bounds, self.labels):
            age_group = age_group.when(age < bound, label)
        return age_group.otherwise(self.labels[-1])


def gender_label(code: Column) -> Column:
    """Map the male code to ``male`` and all else, including null, to ``female``, as reports do."""
    return F.when(code == MALE_CODE, "male").otherwise("female")


def max_columns(*names: str) -> list[Column]:
    """Return a max aggregate per column, used to resolve conflicting profiles within a day."""
    return [F.max(name).alias(name) for name in names]


def first_touch_key(time_col: str) -> Column:
    """Build a sort key struct whose minimum per user holds the acquisition ``source``.

    Rows are ordered by time, with ties broken by source ascending, nulls last.
    """
    return F.struct(
        F.col(time_col).alias("time"), F.isnull("source").alias("unknown"), "source"
    )
