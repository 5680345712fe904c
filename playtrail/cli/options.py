"""Shared CLI options and helpers that build objects from the parsed arguments."""

import os
from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from playtrail.ingest.platforms import PLATFORMS, Platforms, platforms_from_json
from playtrail.operators.sessions import SESSION_GAP_SEC
from playtrail.sources.database import Database, Target
from playtrail.sources.topics import FolderTopic, KafkaTopic, Topic
from playtrail.sources.warehouse import Warehouse

# Read credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "PLAYTRAIL_DB_USER",
    "password": "PLAYTRAIL_DB_PASSWORD",
}


class Option:
    """Arguments for a single `add_argument` call."""

    def __init__(self, name: str, description: str, **kwargs):
        self.name = name
        self.details = {"help": description, **kwargs}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def key_value_option(name: str, description: str) -> Option:
    """Build a repeatable KEY=VALUE option."""
    kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    return Option(name, f"{description}; repeatable", **kwargs)


def _read_platform_file(path: str) -> Platforms:
    return platforms_from_json(Path(path).read_text(encoding="utf-8"))


DATA_DIR_OPTION = Option("--data-dir", "the folder that holds the input", required=True)
TARGET_OPTIONS = (
    Option("--target", "a warehouse folder or a JDBC URL", required=True),
    key_value_option("--jdbc-option", "an option for Spark's JDBC connector"),
)
WAREHOUSE_OPTION = Option(
    "--warehouse", "the folder that holds the tables", required=True
)
SESSION_GAP_OPTION = Option(
    "--gap-sec", "the inactivity that ends a session", type=int, default=SESSION_GAP_SEC
)
PLATFORMS_OPTION = Option(
    "--platforms",
    "a JSON file that adds platforms",
    type=_read_platform_file,
    default=PLATFORMS,
)
TOPIC_OPTIONS = (
    Option(
        "--topic", "a folder, or with --bootstrap-servers a Kafka topic", required=True
    ),
    Option(
        "--bootstrap-servers", "the Kafka brokers, as host:port separated by commas"
    ),
    key_value_option("--kafka-option", "an option for Spark's Kafka connector"),
)


def target_from_args(spark: SparkSession, args: Namespace) -> Target:
    """Return the database or warehouse specified by `--target`."""
    if not args.target.startswith("jdbc:"):
        return Warehouse(spark, args.target)
    env_values = {
        name: os.environ.get(env_var) for name, env_var in _CREDENTIAL_ENV_VARS.items()
    }
    credentials = {name: value for name, value in env_values.items() if value}
    return Database(spark, args.target, {**dict(args.jdbc_option), **credentials})


def topic_from_args(args: Namespace) -> Topic:
    """Return the Kafka or folder topic specified by `--topic`."""
    if args.bootstrap_servers:
        return KafkaTopic(args.bootstrap_servers, args.topic, dict(args.kafka_option))
    return FolderTopic(args.topic)
