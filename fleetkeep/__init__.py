"""fleetkeep: life-cycle jobs for a fleet of ERP databases, written on Spark.

The library reads the registry, settings, accounts, backup listings, file stores,
dump text and upgrade logs of many deployments at once and answers the questions
an operator of such a fleet asks: which version is each deployment on, what should
happen at its next start-up, which backup would be restored, do the files still
match their checksums, and what does a dump really contain.  It also moves data:
dumps in and out, snapshots, archives, encryption and incremental backups.

Sub-packages:

* ``functions`` - column expressions (version keys, yes-flags, comment stripping...)
* ``operators`` - DataFrame-to-DataFrame jobs over settings, accounts, files, backups
* ``sources``   - readers and writers: tables, dumps, snapshots, file trees, archives
* ``plans``     - compositions: upgrade planning, migration, backup and restore
* ``streaming`` - the incremental file backup stream
* ``jobs``      - one function per job taking ``(spark, table_root)``
"""

__version__ = "0.1.0"
