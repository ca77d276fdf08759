"""Cover shapes with cells of the H3 global hexagonal grid.

Under a gnomonic projection, the cells on each icosahedron face form a planar lattice. Shapes are
projected into lattice coordinates and rasterised as on any other grid. Each cell ID is then derived
from its lattice point, with one base-7 digit per resolution.
"""

import cmath
import math
from collections.abc import Sequence
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions import geometry
from loadloom.functions.sphere import great_circle_m, unit_vector
from loadloom.operators.boundaries import materialize_shapes
from loadloom.operators.raster import rasterize_polygons
from loadloom.sources.storage import materialize

# The 20 faces of the H3 icosahedron, in radians: latitude and longitude of the centre, and the
# azimuth of the face's first axis.
FACES = [
    (0.803582649718990, 1.248397419617396, 5.619958268523940),
    (1.307747883455638, 2.536945009877921, 5.760339081714187),
    (1.054751253523952, -1.347517358900397, 0.780213654393430),
    (0.600191595538187, -0.450603909469756, 0.430469363980000),
    (0.491715428198774, 0.401988202911307, 6.130269123335111),
    (0.172745327415619, 1.678146885280434, 2.692877706530643),
    (0.605929321571351, 2.953923329812412, 2.982963003477244),
    (0.427370518328980, -1.888876200336285, 3.532912002790141),
    (-0.079066118549213, -0.733429513380868, 3.494305004259568),
    (-0.230961644455384, 0.506495587332349, 3.003214169499538),
    (0.079066118549213, 2.408163140208925, 5.930472956509812),
    (0.230961644455384, -2.635097066257444, 0.138378484090255),
    (-0.172745327415619, -1.463445768309360, 0.448714947059150),
    (-0.605929321571351, -0.187669323777382, 0.158629650112549),
    (-0.427370518328980, 1.252716453253508, 5.891865957979239),
    (-0.600191595538187, 2.690988744120037, 2.711123289609793),
    (-0.491715428198774, -2.739604450678486, 3.294508837434268),
    (-0.803582649718990, -1.893195233972397, 3.804819692245440),
    (-1.307747883455638, -0.604647643711872, 3.664438879055192),
    (-1.054751253523952, 1.794075294689397, 2.361378999196363),
]

# The H3 index digit for each direction, counter-clockwise from a face's first axis.
DIGITS = [4, 6, 2, 3, 1, 5]

# Lattice points are complex numbers i + j × _OMEGA, and a face's corners lie two base cells from
# its centre. Successive resolutions alternate between two refinement factors of norm 7.
_OMEGA = cmath.exp(2j * math.pi / 3)
_REFINEMENTS = (2 - _OMEGA, 3 + _OMEGA)
_BASE_CELL_SPACING = (3 - math.sqrt(5)) / 2


def polygons_to_cells(
    boundaries: DataFrame, keys: Sequence[str], resolution: int = 8
) -> DataFrame:
    """Return ``cell``, ``centre_lon`` and ``centre_lat`` for the cells centred inside each shape.

    ``keys`` must uniquely identify a row and shapes must be valid. Edges are treated as great-circle
    arcs. A shape too small to contain a cell centre falls back to the cell of its first vertex, with
    ``centre_inside`` set to false, so that every shape is indexed.
    """
    if not 0 <= resolution <= 15:
        raise ValueError("the resolution must be between 0 and 15")
    # Both broadcast tables have a small, fixed size: 20 faces and 16 base cells per face.
    faces = F.broadcast(
        boundaries.sparkSession.createDataFrame(_build_face_frames(resolution))
    )
    projected = _project_to_lattice(
        _with_faces(boundaries.select(*keys, "shape")), faces, keys
    )
    projected = materialize_shapes(projected)

    point_cols = [*keys, "face", "grid_x", "grid_y"]
    covered = rasterize_polygons(projected, [*keys, "face"]).join(faces, "face")
    is_on_face = (
        f"least({', '.join(_linear_combination_exprs('insets'))}) >= -1 - 1E-12"
    )
    interior_points = materialize(
        covered.filter(is_on_face).selectExpr(*point_cols, "true AS centre_inside")
    )
    unmatched = projected.filter("is_home").join(
        interior_points.select(*keys).distinct(), [*keys], "left_anti"
    )
    fallback_points = _snap_first_vertex_to_lattice(unmatched).selectExpr(
        *point_cols, "false AS centre_inside"
    )

    x, y, z = (
        f"normal[{axis}] + {offset}"
        for axis, offset in enumerate(_linear_combination_exprs("steps"))
    )
    cells = _with_cell_ids(interior_points.union(fallback_points), resolution)
    return cells.join(faces, "face").selectExpr(
        *keys,
        "cell",
        f"degrees(atan2({y}, {x})) AS centre_lon",
        f"degrees(atan2({z}, hypot({x}, {y}))) AS centre_lat",
        "centre_inside",
    )


def points_to_cells(
    points: DataFrame, keys: Sequence[str], resolution: int = 8
) -> DataFrame:
    """Return the H3 ``cell`` containing each point (``lon``, ``lat``)."""
    faces = F.broadcast(
        points.sparkSession.createDataFrame(_build_face_frames(resolution))
    )
    shapes = points.selectExpr(
        *keys, "array(array(array(struct(lon AS x, lat AS y)))) AS shape"
    )
    projected = materialize(
        _project_to_lattice(_with_faces(shapes).filter("is_home"), faces, keys)
    )
    return _with_cell_ids(_snap_first_vertex_to_lattice(projected), resolution).select(
        *keys, "cell"
    )


def _with_faces(boundaries: DataFrame) -> DataFrame:
    """Return one row per shape and candidate face; ``is_home`` marks the first vertex's face."""
    centres = ", ".join(
        f"struct({math.degrees(lon)!r}D AS x, {math.degrees(lat)!r}D AS y)"
        for lat, lon, _ in FACES
    )
    distance_expr = great_circle_m("first.x", "first.y", "p.x", "p.y")
    with_distances = boundaries.selectExpr("*", "shape[0][0][0] AS first").selectExpr(
        "*",
        f"array_max(transform({geometry.points('shape')}, p -> {distance_expr})) AS reach",
        f"transform(array({centres}), p -> {distance_expr}) AS distances",
    )
    return (
        with_distances.selectExpr("*", "posexplode(distances) AS (face, distance)")
        .filter("distance <= array_min(distances) + 2 * reach")
        .selectExpr(
            "*", "face + 1 = array_position(distances, array_min(distances)) AS is_home"
        )
    )


def _project_to_lattice(
    boundaries: DataFrame, faces: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Project each shape onto the plane of its face, in lattice coordinates."""
    x, y, depth = (
        " + ".join(f"{axis}[{n}] * v[{n}]" for n in range(3))
        for axis in ("axes[0]", "axes[1]", "normal")
    )
    point = f"""IF({depth} > 0, struct(({x}) / ({depth}) AS x, ({y}) / ({depth}) AS y),
        raise_error('a shape spans too much of the globe for the hexagon grid'))"""
    vectors = f"transform(ring, p -> array({', '.join(unit_vector('p.x', 'p.y'))}))"
    shape = geometry.map_rings("shape", f"transform({vectors}, v -> {point})")
    return boundaries.join(faces, "face").selectExpr(
        *keys, "face", "is_home", f"{shape} AS shape"
    )


def _snap_first_vertex_to_lattice(projected: DataFrame) -> DataFrame:
    """Add the nearest of the four lattice points surrounding each shape's first vertex."""
    corner = "struct(floor(v.x) + n % 2 AS grid_x, floor(v.y) + n DIV 2 AS grid_y)"
    dx, dy = "(c.grid_x - v.x)", "(c.grid_y - v.y)"
    nearest = f"""array_min(transform(transform(sequence(0, 3), n -> {corner}),
        c -> struct({dx} * {dx} - {dx} * {dy} + {dy} * {dy} AS distance, c AS point))).point"""
    with_vertex = projected.selectExpr("*", "shape[0][0][0] AS v")
    return with_vertex.selectExpr("*", f"inline(array({nearest}))")


def _with_cell_ids(points: DataFrame, resolution: int) -> DataFrame:
    """Add the H3 ``cell`` ID by traversing each lattice point's parents up to its base cell.

    Dividing by a level's refinement factor gives the parent, and the remainder gives the direction.
    An ID packs a header, the base cell and three bits per level, with unused levels set to all ones.
    """
    levels = range(1, resolution + 1)
    points = points.selectExpr("*", "grid_x AS i", "grid_y AS j")
    for level in reversed(levels):
        i, j, omega = (
            ("3 * i - j", "i + 2 * j", 2)
            if level % 2
            else ("2 * i + j", "3 * j - i", 4)
        )
        cases = " ".join(f"WHEN {pow(1 + omega, n, 7)} THEN {n}" for n in range(6))
        points = points.withColumns(
            {
                f"direction_{level}": F.expr(
                    f"CASE pmod(i + {omega} * j, 7) {cases} END"
                ),
                "i": F.expr(f"floor(({i} + 3) / 7)"),
                "j": F.expr(f"floor(({j} + 3) / 7)"),
            }
        )

    leading_direction = F.coalesce(
        *(f"direction_{level}" for level in levels), F.lit(0)
    )
    header = (1 << 59) + (resolution << 52) + (1 << 3 * (15 - resolution)) - 1
    digit_template = (
        f"coalesce(get(array{tuple(DIGITS)}, int((direction_{{}} + turn) % 6)), 0)"
    )
    bit_fields = [
        f"{digit_template.format(level)} * {8 ** (15 - level)}L" for level in levels
    ]
    index_expr = " + ".join([f"{header}L", "shiftleft(base_cell, 45)", *bit_fields])
    base_cells = F.broadcast(
        points.sparkSession.createDataFrame(_build_base_cell_lookup())
    )
    # Nullable join keys would push null checks down through every level, doubling the work at each.
    return (
        points.fillna(0, ["i", "j"])
        .join(base_cells, ["face", "i", "j"])
        .withColumn("turn", F.get("turns", leading_direction))
        .withColumn("cell", F.expr(f"lower(hex({index_expr}))"))
    )


def _linear_combination_exprs(basis_col: str) -> list[str]:
    """Build SQL per component of ``grid_x * u + grid_y * v`` for the 3D vectors in ``basis_col``."""
    return [
        f"grid_x * {basis_col}[0][{n}] + grid_y * {basis_col}[1][{n}]" for n in range(3)
    ]


def _compute_face_plane(face: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a face's centre and the complex vector v that maps point z to centre + Re(z × v)."""
    lat, lon, azimuth = FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0])
    axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return centre, _BASE_CELL_SPACING * (axis - 1j * np.cross(centre, axis))


@cache
def _build_face_frames(resolution: int) -> pa.Table:
    """Build each face's basis vectors for mapping between 3D and the lattice at ``resolution``."""
    scale = math.prod(_REFINEMENTS[level % 2] for level in range(resolution))
    lattice_basis = np.array([1, _OMEGA]) / scale
    frames = []
    for face in range(len(FACES)):
        centre, vector = _compute_face_plane(face)
        steps = np.outer(lattice_basis, vector).real
        frames.append(
            {
                "face": face,
                "normal": centre.tolist(),
                "steps": steps.tolist(),
                "axes": np.linalg.pinv(steps).T.tolist(),
                "insets": np.outer(lattice_basis, _OMEGA ** np.arange(3)).real.tolist(),
            }
        )
    return pa.Table.from_pylist(frames)


@cache
def _build_base_cell_lookup() -> pa.Table:
    """Build a lookup of the base cells overlapping each face, with their face-to-cell rotations.

    The 122 cells are numbered from north to south, and each takes its orientation from a home face.
    Cells at icosahedron vertices are pentagons, which have five sectors and omit the digit 1.
    """
    inner = [(0, 0), (1, 0), (0, 1), (-1, -1)]
    corners = [(2, 0), (0, 2), (-2, -2)]
    edges = [(1, 1), (-1, 0), (0, -1)]
    outer = [(2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1)]
    # All five faces in a band own the cells at the same edge positions. A pentagon's home face is
    # one whose first axis points at it.
    home_edges = [edges[:2], edges[2:], edges[:1], edges[1:]]
    home_corners = {face: corners[:1] for face in (0, *range(5, 15), 19)}

    def locate_cell(face: int, i: int, j: int) -> tuple[np.ndarray, int, np.ndarray]:
        """Return a cell's centre, a reference direction on the face, and its 3D orientation."""
        centre, vector = _compute_face_plane(face)
        position = centre + ((i + j * _OMEGA) * vector).real
        direction = round(cmath.phase(-i - j * _OMEGA) * 3 / math.pi)
        heading = (cmath.rect(1, direction * math.pi / 3) * vector).real
        return (
            position / np.linalg.norm(position),
            direction,
            np.cross(position, heading),
        )

    base_cells = [
        locate_cell(face, *cell)
        for face in range(len(FACES))
        for cell in inner + home_edges[face // 5] + home_corners.get(face, [])
    ]
    base_cells.sort(key=lambda base_cell: -base_cell[0][2])
    positions = np.array([position for position, *_ in base_cells])

    rows = []
    for face, (i, j) in product(range(len(FACES)), inner + edges + corners + outer):
        position, direction, heading = locate_cell(face, i, j)
        base_cell_id = int((positions @ position).argmax())
        _, home_direction, home_heading = base_cells[base_cell_id]
        sectors = [(home_direction + step) % 6 for step in range(6)]
        if (i, j) in corners:
            sectors.remove(DIGITS.index(1))
        angle = math.atan2(
            np.cross(home_heading, heading) @ position, home_heading @ heading
        )
        sector = round(angle * len(sectors) / math.tau)
        rotations = [
            (
                sectors[(sector + (leading - direction + 3) % 6 - 3) % len(sectors)]
                - leading
            )
            % 6
            for leading in range(6)
        ]
        rows.append(
            {
                "face": face,
                "i": i,
                "j": j,
                "base_cell": base_cell_id,
                "turns": rotations,
            }
        )
    return pa.Table.from_pylist(rows)
