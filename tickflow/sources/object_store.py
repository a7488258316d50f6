"""Access to S3-compatible object stores. Requires hadoop-aws on the Spark classpath."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """An S3 endpoint and its keys. Without keys, Hadoop uses environment or instance credentials."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both an access key and a secret key, or neither")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ObjectStore | None":
        """The store in ``spark.tickflow.store.endpoint``, ``.accessKey`` and ``.secretKey``."""
        endpoint, access_key, secret_key = (
            spark.conf.get(f"spark.tickflow.store.{name}", None)
            for name in ("endpoint", "accessKey", "secretKey")
        )
        return cls(endpoint, access_key, secret_key) if endpoint else None

    def settings(self, bucket: str) -> dict[str, str]:
        """Return Hadoop S3A settings scoped to ``bucket``, so other buckets are unaffected."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": str(self.path_style).lower(),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"fs.s3a.bucket.{bucket}.{key}": value
            for key, value in options.items()
            if value
        }

    def attach(self, spark: SparkSession, bucket: str) -> str:
        """Configure access to an existing bucket or ``bucket/prefix`` and return its URI."""
        for key, value in self.settings(bucket.partition("/")[0]).items():
            spark.conf.set(key, value)
        return f"s3a://{bucket}"
