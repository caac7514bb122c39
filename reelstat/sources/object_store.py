"""Access to S3-compatible object stores through Hadoop's S3A connector.

The connector jar (``hadoop-aws`` and its AWS SDK) must be on the cluster's
classpath; these helpers only produce the settings.  Paths then use the
``s3a://bucket/key`` form with every reader and writer of this package.
"""

from __future__ import annotations

import os



def object_store_settings(
    endpoint: str,
    access_key: str,
    secret_key: str,
    region: str | None = None,
    path_style: bool = False,
    ssl: bool = True,
) -> dict[str, str]:
    """Spark settings that point S3A at an S3-compatible endpoint."""
    settings = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if region:
        settings["spark.hadoop.fs.s3a.endpoint.region"] = region
    return settings


def settings_from_environment(prefix: str = "OBJECT_STORE_") -> dict[str, str]:
    """Settings from ``<prefix>ENDPOINT``, ``ACCESS_KEY``, ``SECRET_KEY`` (all
    required) and optional ``REGION``, ``PATH_STYLE``; empty if any is missing."""
    env = os.environ
    endpoint, ak, sk = (env.get(prefix + k) for k in ("ENDPOINT", "ACCESS_KEY", "SECRET_KEY"))
    if not (endpoint and ak and sk):
        return {}
    return object_store_settings(
        endpoint,
        ak,
        sk,
        region=env.get(prefix + "REGION"),
        path_style=env.get(prefix + "PATH_STYLE", "false").lower() == "true",
    )
