"""Random shapes on a small grid, where touching, overlapping and collinear edges are common."""

import random

from tests.shapes import box, ring


def random_ring(rng: random.Random, size: int = 6) -> list[tuple]:
    type_draw = rng.random()
    if type_draw < 0.35:
        west, east, south, north = (
            *sorted(rng.sample(range(size + 1), 2)),
            *rng.sample(range(size + 1), 2),
        )
        return box(west, south, east, north)
    num_vertices = 3 if type_draw < 0.8 else rng.randint(2, 7)
    span = rng.choice([2, 3, size])
    origin = [rng.randint(0, size - span) for _ in "xy"]
    return ring(
        *(start + rng.randint(0, span) for _ in range(num_vertices) for start in origin)
    )


def random_shape(rng: random.Random, size: int = 6) -> list:
    def random_polygon() -> list:
        holes = [
            random_ring(rng, size) for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 3]))
        ]
        use_full_grid = holes and rng.random() < 0.8
        return [
            box(0, 0, size, size) if use_full_grid else random_ring(rng, size),
            *holes,
        ]

    return [random_polygon() for _ in range(rng.choice([1, 1, 2, 3]))]
