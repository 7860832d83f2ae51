"""Sample data: two textbook datasets with known decision trees, and a random row generator."""

from __future__ import annotations

import random
from itertools import product

# The weather dataset from Quinlan (1986).
TENNIS_DOMAINS = {
    "Outlook": ["Sunny", "Overcast", "Rain"],
    "Temperature": ["Hot", "Mild", "Cool"],
    "Humidity": ["High", "Normal"],
    "Wind": ["Weak", "Strong"],
    "Play": ["Yes", "No"],
}
TENNIS_LINES = """\
Sunny,Hot,High,Weak,No
Sunny,Hot,High,Strong,No
Overcast,Hot,High,Weak,Yes
Rain,Mild,High,Weak,Yes
Rain,Cool,Normal,Weak,Yes
Rain,Cool,Normal,Strong,No
Overcast,Cool,Normal,Strong,Yes
Sunny,Mild,High,Weak,No
Sunny,Cool,Normal,Weak,Yes
Rain,Mild,Normal,Weak,Yes
Sunny,Mild,Normal,Strong,Yes
Overcast,Mild,High,Strong,Yes
Overcast,Hot,Normal,Weak,Yes
Rain,Mild,High,Strong,No
""".splitlines()
TENNIS_ROWS = [tuple(line.split(",")) for line in TENNIS_LINES]
TENNIS_TREE = """\
Outlook = Sunny
|----Humidity = High : No
|----Humidity = Normal : Yes
Outlook = Overcast : Yes
Outlook = Rain
|----Wind = Weak : Yes
|----Wind = Strong : No
""".splitlines()

# The car evaluation dataset from Bohanec and Rajkovic (1988).
CAR_DOMAINS = {
    "buying": ["vhigh", "high", "med", "low"],
    "maint": ["vhigh", "high", "med", "low"],
    "doors": ["2", "3", "4", "5more"],
    "persons": ["2", "4", "more"],
    "lug_boot": ["small", "med", "big"],
    "safety": ["low", "med", "high"],
    "class": ["unacc", "acc", "good", "vgood"],
}
# Price grade by buying price (rows) and maintenance cost (columns); 0 is the most expensive.
_PRICE_GRADES = ((0, 0, 1, 1), (0, 1, 1, 1), (1, 1, 2, 3), (1, 2, 3, 3))
# Class label by price grade (rows) and technical grade (columns).
_CAR_CLASSES = (
    ("unacc", "unacc", "unacc", "unacc"),
    ("unacc", "unacc", "acc", "acc"),
    ("unacc", "acc", "acc", "vgood"),
    ("unacc", "acc", "good", "vgood"),
)


def generate_car_rows() -> list[tuple[str, ...]]:
    """Generate all 1,728 attribute combinations, labelled by price, comfort and safety."""
    domains = list(CAR_DOMAINS.values())[:-1]
    rows = []
    for indices in product(*(range(len(values)) for values in domains)):
        buying, maint, doors, persons, boot, safety = indices
        is_cramped = persons == 0 or (doors, persons, boot) == (0, 2, 0)
        is_roomy = boot == 2 or (boot == 1 and doors + persons >= 3)
        technical_grade = 0 if is_cramped or safety == 0 else safety + is_roomy
        label = _CAR_CLASSES[_PRICE_GRADES[buying][maint]][technical_grade]
        rows.append((*(values[i] for values, i in zip(domains, indices)), label))
    return rows


def format_header(domains: dict[str, list[str]]) -> str:
    """Format the domains as header file text, treating the last one as the class labels."""
    names = [*list(domains)[:-1], "Class values"]
    return "".join(
        f"{name}: {', '.join(values)}\n"
        for name, values in zip(names, domains.values())
    )


# Deliberate edge cases: unsorted domains, a value that never occurs, and special characters.
NOISY_DOMAINS = {
    "a": ["z", "x", "unseen", "y"],
    "b": ["10", "9", "2", "1", "0", "7", "8", "5", "3"],
    "c": ["", " ", "it's", "${env:HOME}"],
    "d": ["é", "e\u0301", "\\"],
    "e": ["only"],
    "kind": ["\U0001d4b5", "ｚ", "10", "9"],
}


def generate_noisy_rows(count: int, seed: int) -> list[tuple[str, ...]]:
    """Generate rows noisily labelled from ``a`` and ``c``, with duplicates and label conflicts."""
    rng = random.Random(seed)
    *feature_domains, classes = NOISY_DOMAINS.values()
    rows = []
    for _ in range(count):
        row = [
            rng.choice([v for v in values if v != "unseen"])
            for values in feature_domains
        ]
        true_label = classes[
            (feature_domains[0].index(row[0]) + len(row[2])) % len(classes)
        ]
        rows.append((*row, true_label if rng.random() < 0.7 else rng.choice(classes)))
    return rows
