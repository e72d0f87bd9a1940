"""Spark jobs that reconcile a municipal assessment roll with county address points.

The package builds the property import file of a code-enforcement system and its companion
reports: it selects the right yearly snapshot, owners and deeds for each parcel, joins parcels to
address points by print key, keeps account numbers stable from run to run, and formats owner names
and mailing labels.  Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["schemas", "session", "tables"]
