SELECT
    l_returnflag,
    metric,
    count(measured) FILTER (isfinite(measured)) AS value_count,
    avg(measured) FILTER (isfinite(measured)) AS mean,
    stddev_samp(measured) FILTER (isfinite(measured)) AS std_dev
FROM lineitem UNPIVOT INCLUDE NULLS (measured FOR metric IN (l_quantity, l_extendedprice, l_discount, l_tax))
GROUP BY ALL
