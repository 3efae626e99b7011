"""Reports over a folder of fleet tables (``queries``), jobs that write tables
(``jobs``) and the reference SQL that states each exact report (``reference_sql``)."""
