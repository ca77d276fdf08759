"""SQL expressions for points on the sphere, given as longitude and latitude in degrees."""

from loadloom.functions.geometry import EARTH_RADIUS_M


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Compute the haversine distance in metres, which stays accurate for nearby points."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))"


def unit_vector(lon: str, lat: str) -> tuple[str, str, str]:
    """Convert a point to a 3-D unit vector to avoid special cases at the poles and antimeridian."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )
