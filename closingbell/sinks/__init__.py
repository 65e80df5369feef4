"""Writers: statistics partitions, text records, report CSV folders, export tables, catalog."""
