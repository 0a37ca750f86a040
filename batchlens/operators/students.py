"""Student master and final-year results, as copied from the school's database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def student_results(students: DataFrame, results: DataFrame) -> DataFrame:
    """One row per final-year result with its student's name and address.

    Students are matched on equal non-null ``student_id``; results of unknown
    students and students without results are left out. Both tables grow, so
    this is a shuffled equi-join on the student key (adaptive execution
    broadcasts the master when it turns out small); a student holds few
    results, so no key is hot.
    """
    return (results.where(F.col("student_id").isNotNull())
            .join(students.select("student_id", "name", "address"), "student_id")
            .select("student_id", "name", "address", "fy_id", "result"))
