"""Prevent a resumed job from mixing results produced with different settings in one output folder."""

from pyspark.sql import SparkSession

from beatbook.storage.files import Location


def pin_settings(spark: SparkSession, folder: str, settings: str) -> None:
    """Save the settings in the job's folder on the first run, and raise ValueError if they differ in a later run."""
    settings_file = Location(spark, folder).child("_settings.txt")
    if not settings_file.exists():
        settings_file.create_text(settings)
    elif (saved_settings := settings_file.read_text()) != settings:
        raise ValueError(
            f"{folder} was begun with {saved_settings}; choose another output folder for {settings}"
        )
