"""Small-file I/O through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file systems configured in a Spark session."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, so that later jobs resolve it to the same location."""
        return self._locate(path)[1].toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def mean_file_size(self, path: str) -> int:
        """Return the size in bytes of a file, or the mean size of the files under a directory."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getLength() // max(summary.getFileCount(), 1)

    def data_files(self, path: str) -> Iterator[str]:
        """Yield the file at ``path``, or the files in that directory, skipping hidden and empty files."""
        fs, hadoop_path = self._locate(path)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if (
                status.isFile()
                and status.getLen()
                and not status.getPath().getName().startswith(("_", "."))
            ):
                yield status.getPath().toString()

    def first_file(self, path: str) -> str:
        """Return the first data file listed at ``path``, or raise ``FileNotFoundError`` if there is none."""
        file_path = next(self.data_files(path), None) if self.exists(path) else None
        if file_path is None:
            raise FileNotFoundError(f"There is no data file at {path}")
        return file_path

    def first_line(self, path: str) -> str:
        """Return the first non-empty line of a UTF-8 file, stripping any byte-order mark."""
        with closing(self._open(path)) as stream:
            text = bytes(stream.readNBytes(64 * 1024)).decode(
                "utf-8-sig", errors="replace"
            )
        return next(filter(None, text.splitlines()), "")

    def parquet_columns(self, uri: str) -> list[str]:
        """Return the column names in a Parquet file's footer, followed by the partition columns in its path."""
        input_file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        input_file = input_file.fromPath(
            self._path(self._java("java.net.URI")(uri)), self._configuration
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
        ) as reader:
            schema = reader.getFileMetaData().getSchema().toString()
        return re.findall(r"(?m)^  \w+ \S+ (\w+)", schema) + re.findall(r"/(\w+)=", uri)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file in full, stripping any byte-order mark."""
        with closing(self._open(path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, path: str, text: str) -> None:
        """Write UTF-8 text to a temporary file and rename it, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode("utf-8"))
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(fs.getUri(), self._configuration).rename(
            temp_path, hadoop_path, options
        )

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file to ``new_path``, which must not already exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._locate(new_path)[1]):
            raise OSError(f"Could not rename {path} to {new_path}")

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self._gateway.jvm, class_name)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(hadoop_path)

    def _open(self, path: str) -> JavaObject:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"There is no file {path}")
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)
        codec = codec_factory.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        return stream if codec is None else codec.createInputStream(stream)
