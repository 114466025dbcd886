"""Limit Spark driver memory usage when one application runs many operators in sequence."""

import gc

import pyarrow as pa
from pyspark.sql import SparkSession

_DIAGNOSTIC_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_OPERATION = "systemTrimNativeHeap"


def _trim_native_heap(spark: SparkSession) -> None:
    """Return freed native memory to the OS, if the JVM supports the trim command."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot call methods on a class that the JDK does not export, so look them up on its interface.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
    methods = {method.getName(): method for method in interface.getMethods()}

    def call_mbean_server(method_name: str, *args):
        java_args = spark.sparkContext._gateway.new_array(
            jvm.java.lang.Object, 1 + len(args)
        )
        java_args[:] = [jvm.javax.management.ObjectName(_DIAGNOSTIC_MBEAN), *args]
        return methods[method_name].invoke(mbean_server, java_args)

    operations = (
        call_mbean_server("getMBeanInfo").getOperations()
        if call_mbean_server("isRegistered")
        else ()
    )
    if any(operation.getName() == _TRIM_OPERATION for operation in operations):
        call_mbean_server("invoke", _TRIM_OPERATION, None, None)


def release_driver_memory(spark: SparkSession) -> None:
    """Release driver memory held by completed operators. DataFrames that are still in use remain valid.

    Spark only cleans up a completed query's broadcasts after garbage collection finds them unreferenced, and
    it only triggers a collection every 30 minutes. The JVM and Arrow also retain freed memory. Without this
    call, the driver's footprint is closer to the sum of all operators' usage than to the largest one.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark._jvm.java.lang.System.gc()
    _trim_native_heap(spark)
