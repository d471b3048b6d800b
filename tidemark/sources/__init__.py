"""Sources and sinks: CSV product lists, ``.xlsx`` workbooks and JDBC tables."""
