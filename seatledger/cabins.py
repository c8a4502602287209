"""Aircraft layouts: cabin definitions and their overflow order."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Cabin:
    """A cabin whose seat labels are ``prefix`` followed by a number from 1 to ``seats``."""

    name: str
    prefix: str
    seats: int

    @property
    def labels(self) -> list[str]:
        return [f"{self.prefix}{number}" for number in range(1, self.seats + 1)]


@dataclass(frozen=True)
class Layout:
    """The cabins of an aircraft, in the order they receive overflow bookings.

    A booking whose class does not exactly match a cabin name falls back to the ``default`` cabin.
    """

    cabins: tuple[Cabin, ...]
    default: str = "economy"

    def __post_init__(self) -> None:
        if self.default not in self.names:
            raise ValueError(
                f"the default cabin {self.default!r} is not one of {self.names}"
            )
        if len(set(self.names)) < len(self.cabins):
            raise ValueError(f"cabin names must differ: {self.names}")
        if any(cabin.seats < 1 for cabin in self.cabins):
            raise ValueError("every cabin needs at least one seat")
        if (
            len({label for cabin in self.cabins for label in cabin.labels})
            < self.capacity
        ):
            raise ValueError("two cabins share a seat label")

    @property
    def names(self) -> list[str]:
        return [cabin.name for cabin in self.cabins]

    @property
    def capacity(self) -> int:
        return sum(cabin.seats for cabin in self.cabins)


# Standard aircraft layout: cabin name, seat prefix and seat count.
STANDARD_LAYOUT = Layout(
    (
        Cabin("first", "F", 50),
        Cabin("business", "B", 100),
        Cabin("economy", "E", 150),
    )
)
