SELECT CAST(d AS DATE) AS "Date", year(d) AS "Year", quarter(d) AS "Quarter", month(d) AS "Month", monthname(d) AS "MonthName",
  left(monthname(d), 3) AS "MonthShort", day(d) AS "Day", isodow(d) AS "DayOfWeek", dayname(d) AS "DayOfWeekName", isodow(d) > 5 AS "IsWeekend",
  weekofyear(d) AS "WeekOfYear", dayofyear(d) AS "DayOfYear", strftime(d, '%Y-%m') AS "YearMonth", year(d) * 100 + month(d) AS "YearMonthNum",
  'Q' || quarter(d) || ' ' || year(d) AS "QuarterName", year(d) * 10000 + month(d) * 100 + day(d) AS "DateKey"
FROM generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
