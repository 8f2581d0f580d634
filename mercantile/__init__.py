"""mercantile: a PySpark warehouse and sales-analytics library for CRM and ERP extracts."""
