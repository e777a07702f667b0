"""Access to S3-compatible object stores through `s3a://` paths.

The cluster needs the `hadoop-aws` package that matches its Hadoop version.
"""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStoreConfig:
    """Endpoint and credentials for an object store.

    If no keys are given, Hadoop's credential provider chain is used. Setting `bucket` scopes the configuration to that
    bucket, so one job can use several object stores. Self-hosted stores usually require path-style access.
    """

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    bucket: str | None = None
    region: str | None = None
    path_style: bool = True

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")

    def settings(self) -> dict[str, str]:
        """Return the Hadoop S3A settings for this object store."""
        prefix = f"fs.s3a.bucket.{self.bucket}" if self.bucket else "fs.s3a"
        values = {
            "endpoint": self.endpoint,
            "endpoint.region": self.region,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"{prefix}.{name}": value
            for name, value in values.items()
            if value is not None
        }


def configure_object_store(
    spark: SparkSession, config: ObjectStoreConfig | None
) -> None:
    """Apply the object store's settings to the session.

    Call this before first accessing a bucket, because Hadoop caches each bucket's connection.
    """
    if config is not None:
        for name, value in config.settings().items():
            spark.conf.set(name, value)
