"""The warehouse's batch jobs and reports, grouped by stage.

Each module defines DataFrame transformations, followed by its entry points. An entry point takes
``(spark, folder)``, where the folder is a warehouse or a source folder, and returns a DataFrame.
"""
