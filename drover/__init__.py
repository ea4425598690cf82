"""drover: livestock production and meat export reporting on Spark.

Statistics offices publish production and export figures as releases that
repeat and revise earlier numbers. This package turns those releases into clean
fact tables, keeps the latest revision of every figure, aligns monthly exports
with quarterly production and derives insights, scenario forecasts, report
datasets, a star schema and data-quality audits. Every step is a
``DataFrame -> DataFrame`` function so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
