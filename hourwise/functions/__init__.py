"""Column builders: pure expressions that stay inside whole-stage codegen."""
from hourwise.functions.paths import feed_of_name, file_name, file_version, site_from_path
from hourwise.functions.time import local_to_utc, parse_hour

__all__ = [
    "feed_of_name",
    "file_name",
    "file_version",
    "local_to_utc",
    "parse_hour",
    "site_from_path",
]
