"""Multi-step jobs: star publication, merges, views, dashboard bundles and the
``(spark, folder)`` entry points in ``lotlens.plans.jobs``."""
