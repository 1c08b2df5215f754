"""Image dimensions and validation rules shared by all fruit jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitwright.operators.images import ImageShape, image_validation_error

SHAPE = ImageShape(height=28, width=28, channels=3)
N_CLASSES = 67


def is_complete_image() -> Column:
    """Return a predicate for images with no missing pixels."""
    return image_validation_error(SHAPE).isNull()


def has_valid_label() -> Column:
    """Return a predicate for images whose `class_code` is non-null and in range."""
    return F.col("class_code").isNotNull() & F.col("class_code").between(
        0, N_CLASSES - 1
    )


def get_invalid_images(images_df: DataFrame) -> DataFrame:
    """Return the images that fail validation, with the error in a `reason` column."""
    return images_df.filter(~is_complete_image()).withColumn(
        "reason", image_validation_error(SHAPE)
    )
