"""Configuration for storing the lake on S3-compatible object storage."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from feedlake.session import new_scratch_path

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.feedlake.s3."


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible endpoint. Requires the ``hadoop-aws`` connector on the cluster.

    Without keys, the connector's default credential chain applies (instance roles, for example).
    Self-hosted stores usually need path-style access, as they lack per-bucket hostnames.
    """

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    region: str = "us-east-1"
    path_style: bool = True

    def __post_init__(self):
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("Give both the access key and the secret key, or neither")

    @classmethod
    def from_session(cls, spark: SparkSession) -> ObjectStore | None:
        """Return the store configured by ``spark.feedlake.s3.*``, or None if no endpoint is set."""

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, default)

        if get_setting("endpoint") is None:
            return None
        return cls(
            endpoint=get_setting("endpoint"),
            access_key=get_setting("access.key"),
            secret_key=get_setting("secret.key"),
            region=get_setting("region", cls.region),
            path_style=get_setting("path.style", "true").lower() == "true",
        )

    def hadoop_settings(self, bucket: str) -> dict[str, str]:
        """Return S3A settings scoped to ``bucket``, leaving other buckets unaffected."""
        settings = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        if self.access_key is not None:
            settings |= {
                "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
                "access.key": self.access_key,
                "secret.key": self.secret_key,
            }
        return {
            f"fs.s3a.bucket.{bucket}.{name}": value for name, value in settings.items()
        }

    def open_bucket(self, spark: SparkSession, bucket: str) -> str:
        """Configure ``spark`` for ``bucket`` and return its URI for use as a layer or lake root."""
        for name, value in self.hadoop_settings(bucket).items():
            spark.conf.set(name, value)
        return f"s3a://{bucket}"


def new_scratch_root(spark: SparkSession) -> tuple[str, str]:
    """Return a new scratch root and a label for its storage location.

    Uses a prefix in ``spark.feedlake.s3.bucket``, or a scratch directory if no store is configured.
    """
    store = ObjectStore.from_session(spark)
    if store is None:
        log.warning(
            "%sendpoint is not set, so no object store is being tried", SETTING_PREFIX
        )
        return new_scratch_path(spark, "lake"), "shared folder"
    bucket_uri = store.open_bucket(spark, spark.conf.get(SETTING_PREFIX + "bucket"))
    return f"{bucket_uri}/feedlake-lake-{uuid.uuid4().hex}", bucket_uri
